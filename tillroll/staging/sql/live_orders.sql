-- The current orders that count as sales.
SELECT * FROM current_orders WHERE order_status <> 'cancelled'
