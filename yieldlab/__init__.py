"""yieldlab: multi-environment crop-trial analytics and genomic prediction on Spark.

The library reads plot yields, trial metadata, daily weather, soil samples,
environmental covariates and genotype calls as DataFrames, cleans them,
derives environment and genotype features, assembles leakage-free
train / validation / test tables split by year, fits Spark ML and
distributed linear models, and reports per-environment accuracy.

Layout:
  sources/    table readers with explicit schemas, text matrix and CSV I/O
  functions/  column expressions (keys, dates, seasons, grids, statistics)
  operators/  DataFrame -> DataFrame building blocks
  plans/      complete queries and jobs taking (spark, data_dir)
  streaming/  incremental, restartable Structured Streaming jobs
"""

__version__ = "0.1.0"
