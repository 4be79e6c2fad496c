-- The staged lines that reach the sales marts, once for each way in which they join.
SELECT *
FROM stg_order_items
JOIN stg_orders USING (order_id)
JOIN stg_stores USING (store_id)
JOIN stg_brands USING (brand_id)
WHERE order_status <> 'cancelled'
