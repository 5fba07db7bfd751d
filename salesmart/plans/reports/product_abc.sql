WITH earning AS (
    SELECT product_id, sum(amount)::DECIMAL(18, 4) AS revenue
    FROM {{line_amounts}} SEMI JOIN products USING (product_id)
    GROUP BY product_id
    HAVING sum(amount) > 0
), running AS (
    SELECT *, row_number() OVER best_first AS revenue_position,
           sum(revenue) OVER best_first AS so_far, sum(revenue) OVER () AS total
    FROM earning
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_position, so_far / total AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * total THEN 'A'
            WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM running
