-- Every order line with its revenue.
SELECT *, unit_price::DECIMAL(20, 2) * (1 - discount) * quantity AS amount
FROM order_details
