SELECT order_number, order_fees, provider_fees, charge_count,
       provider_fees - order_fees AS difference
FROM (SELECT order_number, sum(fees) AS order_fees FROM {{order_facts}}
      WHERE is_current GROUP BY order_number)
JOIN {{order_charges}} USING (order_number)
WHERE difference <> 0
