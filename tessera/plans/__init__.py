"""Ready-made jobs over named tables; each takes ``(spark, data_dir)``."""
