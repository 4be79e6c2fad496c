-- Every raw row against every integrity rule of its table.
WITH checked AS (SELECT * FROM raw_cells JOIN declared_checks USING (relation, column_name)),
ids AS (
    SELECT relation, row_id, count(row_id) OVER (PARTITION BY relation, row_id) AS copies
    FROM raw_cells JOIN source_ids USING (column_name) WHERE relation = 'raw_' || source_name
),
judged (audit, table_name, row_id, rule, holds) AS (
    SELECT 'audit_primary_keys', relation, row_id, 'missing_key', row_id IS NOT NULL FROM ids
    UNION ALL SELECT 'audit_primary_keys', relation, row_id, 'repeated_key', copies <= 1 FROM ids
    UNION ALL SELECT
        'audit_foreign_keys', relation, row_id, column_name,
        EXISTS (SELECT 1 FROM ids WHERE ids.relation = c.parent_relation AND ids.row_id::VARCHAR = c.value)
    FROM checked AS c WHERE check_name = 'relationships'
    UNION ALL SELECT
        'audit_domains', relation, row_id, column_name,
        EXISTS (SELECT 1 FROM allowed_values AS a WHERE a.column_name = c.column_name AND a.value = c.value)
    FROM checked AS c WHERE check_name = 'accepted_values'
    UNION ALL SELECT
        'audit_order_lines', 'raw_order_items', order_item_id,
        unnest(['quantity_below_one', 'negative_net']), unnest([quantity >= 1, net_amount >= 0])
    FROM stg_order_items
    UNION ALL SELECT
        'audit_returns', 'raw_returns', return_id,
        unnest(['negative_amount', 'quantity_below_one', 'amount_above_line']),
        unnest([return_amount >= 0, quantity_returned >= 1, return_amount <= net_amount])
    FROM stg_returns LEFT JOIN current_lines USING (order_item_id)
    UNION ALL SELECT
        'audit_inventory', 'raw_inventory', inventory_id,
        unnest(['negative_on_hand', 'negative_reserved', 'negative_available']),
        unnest([quantity_on_hand >= 0, quantity_reserved >= 0, quantity_available >= 0])
    FROM stg_inventory
    UNION ALL SELECT 'audit_brand_match', 'raw_order_items', order_item_id, 'brand_mismatch', p.brand_id = s.brand_id
    FROM stg_order_items
    LEFT JOIN current_products AS p USING (product_id)
    LEFT JOIN current_orders USING (order_id)
    LEFT JOIN current_stores AS s USING (store_id)
)
SELECT audit, table_name, row_id, rule, holds IS NOT TRUE AS is_violation FROM judged
