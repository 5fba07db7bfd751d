WITH RECURSIVE clean AS {{clean_customers}},
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM clean a JOIN clean b USING (digits)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM clean a JOIN clean b USING (clean_name, country, postal_code)
), reach (customer_id, other) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT customer_id, b FROM reach JOIN links ON a = other
)
SELECT customer_id, min(other) AS master_id, count(*) AS group_size
FROM reach
GROUP BY customer_id
