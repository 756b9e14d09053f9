"""Operators that derive storefront inventory quantities from ERP stock files."""
