"""Ingest landed API pages and files into the tables that downstream jobs read.

Each job saves its table as ``<name>.parquet`` in its run folder, so that folder can serve as
another job's data folder.
"""
