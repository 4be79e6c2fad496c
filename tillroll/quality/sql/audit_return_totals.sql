-- The lines whose returns add up to more than was sold or paid.
SELECT
    order_item_id, quantity, net_amount, count(*) AS return_count,
    coalesce(sum(quantity_returned), 0)::BIGINT AS units_returned, coalesce(sum(return_amount), 0) AS refunded,
    (units_returned > quantity) IS TRUE AS too_many_units, (refunded > net_amount) IS TRUE AS too_much_refunded
FROM current_lines JOIN current_returns USING (order_item_id)
GROUP BY 1, 2, 3
HAVING too_many_units OR too_much_refunded
