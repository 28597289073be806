"""Jobs exposed as query functions that take ``(spark, data_dir)`` and return a DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir``. Where a result can be
expressed in plain SQL, a ``*_SQL`` constant next to the query holds the DuckDB equivalent. These
reference statements favour clarity over speed, and the tests check the queries against them.
"""
