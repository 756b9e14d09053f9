SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
