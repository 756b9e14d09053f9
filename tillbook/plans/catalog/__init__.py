"""Jobs for the barcode index, catalog lookups and catalog data quality checks."""
