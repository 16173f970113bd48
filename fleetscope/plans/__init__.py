"""The inventory jobs, one function per query, each taking ``(spark, source_dir)``."""
