SELECT month, s.category_id, count(*) AS line_count,
       count(*) FILTER (discount > 0) AS discounted_lines,
       sum(p.unit_price * quantity)::DECIMAL(18, 4) AS list_value,
       sum((p.unit_price - s.unit_price) * quantity)::DECIMAL(18, 4) AS price_concession,
       sum(s.unit_price * discount * quantity)::DECIMAL(18, 4) AS discount_value,
       sum(gross_revenue)::DECIMAL(18, 4) AS revenue
FROM {{order_line_revenue}} s JOIN products p USING (product_id)
WHERE gross_revenue IS NOT NULL AND p.unit_price IS NOT NULL
GROUP BY ALL
