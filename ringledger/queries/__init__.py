"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory is never modified. Queries that run a job write to a new warehouse or export
directory under ``spark.checkpoint.dir`` and log its path. Use :mod:`ringledger.plans` to run the
same jobs against persistent tables.
"""
