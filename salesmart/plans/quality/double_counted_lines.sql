SELECT order_id, product_id, count(*) AS line_count,
       count(DISTINCT (unit_price, quantity, discount)) AS versions,
       CASE WHEN versions = 1 THEN 'repeat' ELSE 'correction' END AS kind,
       sum(amount)::DECIMAL(18, 4) AS counted_revenue,
       (sum(amount) - max(amount))::DECIMAL(18, 4) AS excess_revenue
FROM {{line_amounts}}
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id
HAVING count(*) > 1
