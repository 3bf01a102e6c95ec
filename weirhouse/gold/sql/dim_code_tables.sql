SELECT 'dim_source' AS dimension, row_number() OVER (ORDER BY source_type) AS member_key, source_type AS member,
       NULL::BIGINT AS score
FROM (SELECT DISTINCT source_type FROM silver_sales_lines)
UNION ALL
VALUES ('dim_source', -1, 'Unknown', NULL), ('dim_channel', 1, 'Online', NULL), ('dim_channel', 2, 'Offline', NULL),
       ('dim_aspect', 1, 'Quality', NULL), ('dim_aspect', 2, 'Delivery', NULL), ('dim_aspect', 3, 'Price', NULL),
       ('dim_aspect', 4, 'Service', NULL), ('dim_aspect', 5, 'Durability', NULL), ('dim_aspect', 6, 'General', NULL),
       ('dim_sentiment', 1, 'positive', 1), ('dim_sentiment', 2, 'neutral', 0), ('dim_sentiment', 3, 'negative', -1)
