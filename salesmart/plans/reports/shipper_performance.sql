WITH timed AS (
    SELECT *, shipped_date > required_date AS late,
           CASE WHEN shipped_date >= order_date THEN shipped_date - order_date END AS days_to_ship
    FROM {{dated_orders}}
)
SELECT month, ship_via, company_name AS shipper_name, count(*) AS order_count,
       count(*) FILTER (shipped_date IS NULL) AS unshipped_count,
       count(*) FILTER (late) AS late_count, avg(late::INTEGER) AS late_share,
       avg(days_to_ship) AS mean_days, median(days_to_ship) AS median_days,
       sum(freight)::DECIMAL(18, 2) AS total_freight
FROM timed LEFT JOIN shippers ON shipper_id = ship_via
GROUP BY ALL
