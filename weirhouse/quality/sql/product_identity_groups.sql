WITH RECURSIVE labelled AS (
    SELECT productid, unnest(['number ' || productnumber, 'name ' || nullif(lower(tidy(name)), '')]) AS label
    FROM silver_products WHERE productid IS NOT NULL
), links AS (
    SELECT DISTINCT a.productid AS here, b.productid AS there FROM labelled a JOIN labelled b USING (label)
), reached (product_id, other) AS (
    SELECT productid, productid FROM labelled
    UNION
    SELECT product_id, there FROM reached JOIN links ON here = other
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY product_id
