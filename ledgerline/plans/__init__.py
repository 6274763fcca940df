"""The named jobs. Each takes a SparkSession and the folder holding the input
tables (``<name>.parquet``) and returns a DataFrame; jobs that store tables
write them under the session's shared folder (``spark.checkpoint.dir``)."""
