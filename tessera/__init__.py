"""tessera: DataFrame-first analytics on Spark.

Three families of jobs share one package:

* flight-operations reporting (delays, carriers, aircraft, airports, routes),
  plus ingestion of raw flight feeds in batch and streaming form;
* unit-cost edit distance over string tables (pair scoring, similarity joins,
  near-copy families);
* linear modelling at scale (normal equations, ridge, lasso, constrained
  least squares, sparse coding) where every pass over the rows runs on Spark
  and only small per-group statistics meet NumPy.

Operators take and return DataFrames. ``tessera.plans`` wires them to named
tables for ready-made jobs that take ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
