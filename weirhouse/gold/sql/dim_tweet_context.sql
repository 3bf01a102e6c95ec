SELECT row_number() OVER (ORDER BY lang, source_app) AS context_key, lang, source_app
FROM (SELECT DISTINCT coalesce(lang, 'Unknown') AS lang, coalesce(source, 'Unknown') AS source_app FROM silver_tweets)
WHERE NOT (lang = 'Unknown' AND source_app = 'Unknown')
UNION ALL
SELECT -1, 'Unknown', 'Unknown'
