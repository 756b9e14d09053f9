WITH kept AS (FROM {{legacy_records}} WHERE len(f) <= width)
SELECT
    o.seq AS order_seq, count(a.seq) OVER (PARTITION BY o.seq ORDER BY a.seq) AS address_no,
    o.f[1] AS entity_id, o.f[2] AS name,
    if(regexp_full_match(o.f[3], '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
       strftime(try_strptime(o.f[3], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), '%Y-%m-%dT%H:%M:%SZ'),
       NULL) AS created_at,
    o.f[6] AS total, o.f[7] AS financial_status, o.f[4] AS fulfillment_status, o.f[5] AS email,
    o.f[8] AS taxes, o.f[9] AS shipping,
    a.f[2] || ' ' || a.f[3] AS billing_name, a.f[4] || ' ' || a.f[5] AS shipping_name,
    a.f[7] AS city
FROM (FROM kept WHERE file_kind = 'orders') AS o
LEFT JOIN (FROM kept WHERE file_kind = 'addresses') AS a ON o.f[1] IS NOT DISTINCT FROM a.f[1]
