SELECT CASE grouping(territory_group, territory_key) WHEN 0 THEN 'territory' WHEN 1 THEN 'group' ELSE 'total' END AS level,
       territory_group, territory_key, territory_name, coalesce(sum(line_total), 0) AS revenue, count(*) AS lines,
       count(DISTINCT customer_key) FILTER (customer_key <> -1) AS customers
FROM fact_sales JOIN dim_territory USING (territory_key)
GROUP BY ROLLUP (territory_group, (territory_key, territory_name))
HAVING count(*) > 0
