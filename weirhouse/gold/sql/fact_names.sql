SELECT * FROM (VALUES ('fact_sales'), ('fact_sentiment'), ('fact_inventory')) facts (fact_table)
