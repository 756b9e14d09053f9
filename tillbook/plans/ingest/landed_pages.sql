SELECT *, json_extract(doc, path) AS found
FROM {{landed_documents}}
JOIN (VALUES
    ('orders_graphql', '$.data.orders.edges'),
    ('orders_rest', '$.orders'),
    ('products_graphql', '$.data.products.edges'),
    ('products_rest', '$.products'),
    ('payouts', '$.data.paymentsAccount.payouts.edges'),
    ('balance_txns', '$.data.paymentsAccount.balanceTransactions.edges'),
    ('refund_document', '$.data.order')
) AS paths(kind, path) USING (kind)
