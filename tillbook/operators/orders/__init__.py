"""Order operators: export selection, amount calculations and record layouts."""
