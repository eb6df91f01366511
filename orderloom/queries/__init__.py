"""Built-in queries that take ``(spark, data_dir)`` and read the shop's Parquet tables from that directory.

Queries that write output use a new subdirectory of the checkpoint directory and return the data
read back from it. To choose the output location, call the job in ``orderloom.plans`` or
``orderloom.streaming`` directly.

The ``.sql`` files alongside the queries are DuckDB reference implementations that the tests
compare results against. See ``orderloom.queries.checking``.
"""
