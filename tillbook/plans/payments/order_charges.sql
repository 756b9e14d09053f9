SELECT order_number, count(*) AS charge_count, sum(coalesce(amount, 0)) AS charged,
       sum(coalesce(fee, 0)) AS provider_fees
FROM {{distinct_txns}}
WHERE type = 'CHARGE' AND order_number IS NOT NULL
GROUP BY order_number
