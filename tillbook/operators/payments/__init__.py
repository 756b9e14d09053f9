"""Payment operators: payouts, their transactions, and reconciliation with orders and the ledger."""
