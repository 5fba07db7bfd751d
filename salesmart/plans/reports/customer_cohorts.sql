WITH cohorts AS (
    SELECT customer_id, min(month) AS cohort_month,
           count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM {{dated_orders}}
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month::DATE, month::DATE)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention,
       coalesce(sum(amount), 0)::DECIMAL(18, 4) AS revenue
FROM {{dated_orders}} JOIN cohorts USING (customer_id) LEFT JOIN {{line_amounts}} USING (order_id)
WHERE month IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
