WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS backlog_date
    FROM order_headers
), valued AS (
    SELECT order_id, order_date, required_date, coalesce(shipped_date, 'infinity') AS closed,
           sum(amount) AS amount
    FROM order_headers LEFT JOIN {{line_amounts}} USING (order_id)
    GROUP BY ALL
)
SELECT backlog_date, count(order_id) AS open_orders,
       count(*) FILTER (required_date < backlog_date) AS overdue_orders,
       coalesce(sum(amount), 0)::DECIMAL(18, 4) AS open_revenue
FROM calendar LEFT JOIN valued ON order_date <= backlog_date AND closed > backlog_date
GROUP BY backlog_date
