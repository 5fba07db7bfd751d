SELECT *
FROM (FROM {{product_records}} UNION ALL BY NAME FROM products)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY batch_date DESC NULLS LAST, record_id DESC) = 1
