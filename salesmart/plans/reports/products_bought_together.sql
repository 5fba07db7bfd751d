WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS with_product FROM {{order_baskets}}
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.with_product AS orders_a, b.with_product AS orders_b,
       pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
       pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 3
