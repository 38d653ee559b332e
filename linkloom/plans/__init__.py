"""Built-in queries over a crawl data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data also accept an ``output`` directory, which defaults to a scratch path.
Each ``*_sql`` module holds DuckDB reference SQL for the matching query module; the tests compare their results.
"""
