"""flowmatrix: institution-to-institution traffic matrices from sampled flow records, on Spark.

Layers, bottom up: ``functions`` (Column expressions), ``sources`` (tables,
files, history, snapshots, published chart files), ``operators``
(DataFrame -> DataFrame steps), ``plans`` (the report and the store
pipelines), ``streaming`` (file-stream ingestion) and ``jobs`` (one
function of (spark, tables_dir) per query). ``python -m flowmatrix list``
shows the jobs.
"""

__version__ = "0.1.0"
