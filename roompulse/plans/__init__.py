"""Built-in jobs: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write data also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a matching ``*_sql.py`` with reference queries in plain DuckDB SQL,
which are not designed to scale. The tests compare each job with its reference query.
"""
