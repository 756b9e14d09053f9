"""Readers that conform stored tables, file drops and landed API pages to declared schemas."""
