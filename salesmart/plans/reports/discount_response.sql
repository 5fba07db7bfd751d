SELECT category_id, count(*) AS line_count,
       CASE WHEN count(DISTINCT discount) > 1 THEN regr_slope(ln(quantity), discount) END AS slope,
       CASE WHEN count(DISTINCT discount) > 1 THEN regr_intercept(ln(quantity), discount) END
           AS intercept,
       CASE WHEN count(DISTINCT discount) > 1 AND count(DISTINCT quantity) > 1
            THEN regr_r2(ln(quantity), discount) END AS r_squared
FROM order_details JOIN products USING (product_id) JOIN categories USING (category_id)
WHERE quantity > 0 AND discount >= 0 AND discount < 1
GROUP BY category_id
