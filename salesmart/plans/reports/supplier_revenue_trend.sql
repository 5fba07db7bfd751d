WITH mart AS {{supplier_monthly_revenue}},
calendar AS (
    SELECT supplier_id,
           strftime(unnest(generate_series(min(month)::DATE, max(month)::DATE, INTERVAL 1 MONTH)),
                    '%Y-%m-%d') AS month
    FROM mart
    GROUP BY supplier_id
), series AS (
    SELECT supplier_id, month, coalesce(total_gross_revenue, 0) AS revenue
    FROM calendar LEFT JOIN mart USING (supplier_id, month)
)
SELECT *, lag(revenue) OVER in_time AS prior_month_revenue,
       lag(revenue, 12) OVER in_time AS prior_year_revenue,
       CASE WHEN prior_year_revenue > 0 THEN revenue / prior_year_revenue - 1 END AS year_growth,
       (sum(revenue) OVER (PARTITION BY supplier_id, month[1:4] ORDER BY month))::DECIMAL(18, 4)
           AS year_to_date,
       (sum(revenue) OVER (in_time ROWS 2 PRECEDING))::DECIMAL(18, 4) AS trailing_3_months
FROM series
WINDOW in_time AS (PARTITION BY supplier_id ORDER BY month)
