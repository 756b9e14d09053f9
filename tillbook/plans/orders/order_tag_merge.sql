SELECT
    order_id,
    array_to_string(earned, ',') AS added,
    array_to_string(kept || [t FOR t IN earned IF NOT list_contains(kept, t)], '|') AS tags_list,
    array_to_string([tag_text] || [t FOR t IN earned IF NOT contains(tag_text, t)], ', ')
        AS tags_raw
FROM (
    SELECT
        order_id, tag_text,
        coalesce([t FOR t IN tags IF t IS NOT NULL], []) AS kept,
        if(for_invoicing, ['Invoicing'], []) || if(for_accounting, ['Accounting'], [])
            || if(for_picking, ['Picking'], []) || if(for_dump, ['Downloaded'], []) AS earned
    FROM {{due_orders}}
)
WHERE len(earned) > 0
