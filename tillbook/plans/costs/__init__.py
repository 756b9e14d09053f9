"""Jobs that load the ERP's unit costs into the storefront and report on those costs."""
