"""Migrate orders from the legacy shop to the storefront."""
