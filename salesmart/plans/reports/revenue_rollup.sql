SELECT CASE grouping(order_year, order_month, category_id)
           WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' WHEN 2 THEN 'year_category'
           WHEN 3 THEN 'year' WHEN 6 THEN 'category' ELSE 'total' END AS grain,
       order_year, order_month, category_id, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, sum(gross_revenue)::DECIMAL(18, 4) AS revenue
FROM (SELECT *, month[1:4]::INTEGER AS order_year, month[6:7]::INTEGER AS order_month
      FROM {{order_line_revenue}} WHERE product_known)
GROUP BY ROLLUP (order_year, order_month), ROLLUP (category_id)
HAVING count(*) > 0
