"""Monthly payout report and full-history reconciliation jobs."""
