-- The pairs of products that at least five baskets hold.
WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_products)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
    a.baskets AS count_a, b.baskets AS count_b,
    pair_count / count_a AS confidence_a_to_b, pair_count / count_b AS confidence_b_to_a,
    pair_count * (SELECT count(DISTINCT order_id) FROM basket_products) / (count_a * count_b) AS lift
FROM held AS a JOIN held AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, count_a, count_b
HAVING pair_count >= 5
