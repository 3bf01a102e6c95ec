SELECT category, period, count(customer_key) AS sales_lines, count(author_key) AS tweets,
       count(DISTINCT nullif(customer_key, -1)) AS buyers, count(DISTINCT nullif(author_key, -1)) AS authors
FROM (SELECT *, unnest([strftime(full_date, '%Y'), 'all']) AS period FROM category_events)
GROUP BY category, period
