"""Exposure preparation and reconciliation on Spark.

The package turns a location-level policy working table into per-peril import
files, computes control totals at each stage of the exposure pipeline
(working table, written files, exposure store, geocode summary), reconciles
them, segments accounts into sub-portfolios, compares baseline and candidate
model results within tolerances, validates tables against rules and reports
on job status in batch or as a stream.

Layout:

* ``sources``   -- table schemas, readers and writers (Parquet, import files).
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs that read a folder of tables and return a
  result DataFrame; each is a function of ``(spark, base_dir)``.
* ``streaming`` -- Structured Streaming versions of the job-status jobs.
"""

__version__ = "0.1.0"
