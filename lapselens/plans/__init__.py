"""Named jobs: each reads a folder of tables and returns a result DataFrame.

Every job has the signature ``job(spark, data_dir, **params)``.  Jobs whose
result can be stated in SQL carry that statement beside them as a module
constant (``<NAME>_SQL``), written for DuckDB over the same tables; the test
suite compares the two.
"""
