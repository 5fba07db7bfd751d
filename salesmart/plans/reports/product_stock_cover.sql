WITH sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM order_details JOIN order_headers USING (order_id)
    WHERE quantity > 0 AND (SELECT max(order_date) FROM order_headers) - order_date < 90
    GROUP BY product_id
)
SELECT product_id, supplier_id, company_name AS supplier_name,
       coalesce(units_in_stock, 0)::BIGINT + coalesce(units_on_order, 0) AS units_available,
       coalesce(units, 0) AS units_sold, units_available * 90 / units AS days_of_cover,
       (units_available <= reorder_level) IS TRUE AS needs_reorder
FROM products LEFT JOIN sold USING (product_id) LEFT JOIN suppliers USING (supplier_id)
WHERE discontinued = 0 OR discontinued IS NULL
