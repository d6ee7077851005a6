"""Ready-to-run jobs.  Each takes a SparkSession and a data folder holding the
staging import, the stored catalog tables and the request logs as
``<name>.parquet``, and returns its result as a DataFrame."""
