WITH activity AS (
    SELECT customer_id,
           ((SELECT max(order_date) FROM order_headers) - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS order_count,
           coalesce(sum(amount), 0)::DECIMAL(18, 4) AS revenue
    FROM order_headers JOIN customers USING (customer_id)
    LEFT JOIN {{line_amounts}} USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM activity
