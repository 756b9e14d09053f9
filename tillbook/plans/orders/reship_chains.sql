WITH RECURSIVE tagged AS (
    SELECT *, substr(list_first([t FOR t IN tags IF starts_with(t, 'reship-')]), 8) AS replaces
    FROM {{current_orders}}
), links AS (
    SELECT child.order_id, arg_min(parent.order_id, parent.seq) AS parent_order_id
    FROM tagged AS child
    LEFT JOIN tagged AS parent
        ON replace(parent.name, '#', '') = child.replaces AND parent.created_at < child.created_at
    WHERE child.replaces IS NOT NULL
    GROUP BY child.order_id
), walk(order_id, reached, depth) AS (
    SELECT order_id, order_id, 0 FROM links
    UNION ALL
    SELECT walk.order_id, parent_order_id, depth + 1
    FROM walk JOIN links ON links.order_id = reached
    WHERE parent_order_id IS NOT NULL
)
SELECT order_id, parent_order_id, arg_max(reached, depth) AS root_order_id, max(depth) AS depth
FROM links JOIN walk USING (order_id)
GROUP BY ALL
