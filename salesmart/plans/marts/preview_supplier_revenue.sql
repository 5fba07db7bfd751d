SELECT row_number() OVER (
           ORDER BY month NULLS FIRST, total_gross_revenue DESC NULLS LAST, supplier_id
       )::INTEGER AS row_position, *
FROM {{supplier_monthly_revenue}}
QUALIFY row_position <= 50
