"""tabfit: batch machine learning on tables, built on Spark.

The library loads raw observation tables (Parquet or delimited text),
profiles and cleans missing values, assembles feature vectors, makes
repeatable train/test splits, fits MLlib models (logistic regression,
random forest, linear regression, k-means) and returns predictions,
model parameters and evaluation metrics as DataFrames.

Layout:

- ``tabfit.functions``  column expressions (numeric text parsing, split keys,
  missing-value tests, distances).
- ``tabfit.sources``    readers for Parquet tables and delimited text, shared
  views and cached scans.
- ``tabfit.operators``  DataFrame-in / DataFrame-out building blocks: cleaning,
  profiling, splitting, feature preparation, model fitting and metrics.
- ``tabfit.plans``      end-to-end jobs over the passenger, biopsy, house
  sale, flower, point, embedding and order tables.
- ``tabfit.streaming``  the same parsing, scoring and counting as
  restartable Structured Streaming queries.
"""

__version__ = "0.1.0"
