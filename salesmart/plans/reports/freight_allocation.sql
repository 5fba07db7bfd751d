WITH weighted AS (
    SELECT order_id, product_id, sum(amount)::DECIMAL(18, 4) AS revenue, sign(freight) AS direction,
           (abs(freight) * 100)::HUGEINT AS cents, (sum(amount) * 10000)::HUGEINT AS weight
    FROM {{line_amounts}} JOIN order_headers USING (order_id)
    WHERE amount > 0 AND freight IS NOT NULL
    GROUP BY order_id, product_id, freight
), divided AS (
    SELECT *, cents * weight // sum(weight) OVER (PARTITION BY order_id) AS whole,
           cents * weight % sum(weight) OVER (PARTITION BY order_id) AS remainder
    FROM weighted
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, product_id NULLS LAST)
              <= cents - sum(whole) OVER (PARTITION BY order_id) AS gets_a_cent
    FROM divided
)
SELECT order_id, product_id, revenue,
       ((direction * (whole + gets_a_cent::INTEGER))::BIGINT * 0.01)::DECIMAL(12, 2)
           AS allocated_freight
FROM ranked
