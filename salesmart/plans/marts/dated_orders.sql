-- Every order with its month.
SELECT *, strftime(date_trunc('month', order_date), '%Y-%m-%d') AS month
FROM order_headers
