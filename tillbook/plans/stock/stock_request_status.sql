WITH requests AS (
    SELECT feed_seq, inventory_item_id, queued.quantity, dropped_at AS requested_at,
           lead(dropped_at) OVER (
               PARTITION BY inventory_item_id ORDER BY dropped_at, feed_seq) AS replaced_at
    FROM {{stock_update_outbox}} AS queued JOIN stock_feed ON feed_seq = seq
)
SELECT
    feed_seq, inventory_item_id, quantity, requested_at,
    CASE WHEN failed THEN 'failed' WHEN NOT failed THEN 'applied'
         WHEN replaced_at IS NULL THEN 'pending' ELSE 'superseded' END AS status,
    count(file_id) OVER request AS responses, file_id AS response_file_id, outcome
FROM requests LEFT JOIN (FROM {{update_responses}} WHERE kind = 'stock_update')
    ON subject_id = inventory_item_id AND landed_at >= requested_at
        AND landed_at < coalesce(replaced_at, 'infinity')
WINDOW request AS (PARTITION BY feed_seq, inventory_item_id)
QUALIFY row_number() OVER (request ORDER BY landed_at DESC, file_id DESC) = 1
