"""Named jobs. Each takes a SparkSession and a table source and returns a DataFrame.

Rows delivered or loaded more than once are not deduplicated unless a job states that it counts distinct posts.
Jobs that write data take an ``output`` directory, which defaults to a new one under the shared directory.
Each module has a companion ``_sql`` module with DuckDB reference queries that the tests use to check its jobs.
"""
