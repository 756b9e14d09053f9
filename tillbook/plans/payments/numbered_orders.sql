-- The order that each order number stands for.
SELECT replace(name, '#', '') AS order_number, order_id, transactions
FROM {{current_orders}}
QUALIFY row_number() OVER (PARTITION BY replace(name, '#', '') ORDER BY seq) = 1
