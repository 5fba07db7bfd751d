WITH RECURSIVE baskets AS {{order_baskets}},
total AS (SELECT count(DISTINCT order_id) FROM baskets),
contained (order_id, ids) AS (
    SELECT DISTINCT order_id, []::BIGINT[] FROM baskets
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM contained JOIN baskets USING (order_id)
    WHERE len(ids) = 0 OR product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) * 200 >= greatest((FROM total), 5 * 200)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size,
       count(*) AS order_count, count(*) / (FROM total) AS support
FROM contained
WHERE len(ids) > 0
GROUP BY ids
