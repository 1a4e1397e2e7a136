"""DataFrame-to-DataFrame transformations that never modify stored tables.

Most are lazy. Those that are iterative or need the actual size of an intermediate result evaluate
it eagerly and materialize it under ``spark.checkpoint.dir``.
"""
