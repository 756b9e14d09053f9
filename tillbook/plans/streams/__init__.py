"""Entry points for the incremental jobs."""
