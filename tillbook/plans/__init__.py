"""End-to-end jobs: read tables or files, apply the operators, write the outputs.

Every job is a function ``job(spark, data_dir, **options)`` that returns its result as a
DataFrame. Jobs that write take an ``out`` folder; without one they perform a full dry run in
temporary storage. A ``.sql`` file next to a job is an independent DuckDB reference
implementation, and the tests compare the two results.
"""
