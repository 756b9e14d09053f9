"""ERP-to-storefront stock sync, audit and reporting jobs."""
