-- The sets of three to five products that at least ten baskets hold, grown one product at a time.
WITH RECURSIVE bundles (order_id, products) AS (
    SELECT order_id, [product_id] FROM basket_products
    UNION ALL
    SELECT order_id, list_append(products, product_id) AS longer
    FROM bundles JOIN basket_products USING (order_id)
    WHERE product_id > products[-1] AND len(products) < 5
    QUALIFY count(*) OVER (PARTITION BY longer) >= 10
)
SELECT
    array_to_string(products, ',') AS product_ids, len(products) AS bundle_size, count(*) AS basket_count,
    count(*) / (SELECT count(DISTINCT order_id) FROM basket_products) AS support
FROM bundles
WHERE len(products) >= 3
GROUP BY products
