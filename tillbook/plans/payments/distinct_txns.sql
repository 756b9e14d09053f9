SELECT DISTINCT *, replace(order_name, '#', '') AS order_number FROM balance_txns
