"""Order exports for the ERP and the warehouse, and reports on orders."""
