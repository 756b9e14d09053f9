WITH usable AS (
    SELECT * FROM landed_files SEMI JOIN (FROM {{landed_page_check}} WHERE verdict = 'ok') USING (file_id)
), landed_files AS (
    FROM usable
), all_payouts AS (
    SELECT *, count(*) OVER (PARTITION BY payout_id) AS versions
    FROM ((SELECT *, false AS is_new FROM payouts
           QUALIFY row_number() OVER (PARTITION BY payout_id ORDER BY seq DESC) = 1)
          UNION ALL BY NAME SELECT *, true AS is_new FROM {{payout_pages_ingest}})
    QUALIFY is_new OR versions = 1
), all_txns AS (
    SELECT *, count(*) OVER (PARTITION BY txn_id) AS versions
    FROM (SELECT DISTINCT *, false AS is_new FROM balance_txns
          UNION ALL BY NAME SELECT *, true AS is_new FROM {{balance_pages_ingest}})
    QUALIFY is_new OR versions = 1
), refunded AS (
    SELECT order_id, bool_or(is_new) AS is_new, count(*) AS versions
    FROM (SELECT order_id, false AS is_new FROM order_refunds
          UNION SELECT subject_id, true FROM usable
          WHERE kind = 'refund_document' AND subject_id IS NOT NULL)
    GROUP BY order_id
), all_refunds AS (
    SELECT order_id, total, count(*) AS listings, max(created_date) AS created_date
    FROM (SELECT order_id, refund_id, total, created_date FROM (SELECT DISTINCT * FROM order_refunds)
          WHERE order_id IN (SELECT order_id FROM refunded WHERE NOT is_new)
          UNION ALL SELECT order_id, refund_id, total, created_date FROM {{refund_documents_ingest}})
    GROUP BY order_id, refund_id, total
), records AS (
    SELECT 'payout' AS record_type, payout_id AS record_id, is_new, versions, status,
           NULL AS in_payout, issued_date AS record_date, net AS amount,
           (SELECT count(*) FROM all_txns WHERE payout_id = p.payout_id) AS entries
    FROM all_payouts AS p
    UNION ALL
    SELECT 'txn', txn_id, is_new, versions, NULL, payout_id, txn_date, amount, NULL FROM all_txns
    UNION ALL
    SELECT 'refunds', order_id, is_new, versions, NULL, NULL, max(created_date),
           coalesce(sum(total), 0), coalesce(sum(listings), 0)
    FROM refunded LEFT JOIN all_refunds USING (order_id)
    GROUP BY order_id, is_new, versions
)
SELECT record_type, record_id,
       CASE WHEN versions > 1 THEN 'replaced' WHEN is_new THEN 'inserted' ELSE 'kept' END AS action,
       status, in_payout, record_date, amount, entries
FROM records
