WITH wanted AS (
    SELECT DISTINCT request_seq, name
    FROM {{request_names}}
    QUALIFY bool_and(name LIKE '#%') OVER (PARTITION BY request_seq)
)
SELECT request_seq, r.* EXCLUDE (seq)
FROM wanted JOIN {{current_orders}} USING (name) JOIN {{invoice_rows}} AS r USING (seq)
