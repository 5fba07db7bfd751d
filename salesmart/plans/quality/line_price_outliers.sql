WITH medians AS (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM order_details
    WHERE unit_price IS NOT NULL
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT d.*, median_price, CASE WHEN unit_price > median_price THEN 'high' ELSE 'low' END AS direction
FROM order_details d JOIN medians USING (product_id)
WHERE median_price > 0 AND (unit_price > 5 * median_price OR 5 * unit_price < median_price)
