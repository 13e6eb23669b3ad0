"""Jobs over a data folder: each function takes a SparkSession and the folder
holding the tables (``<name>.parquet``) and returns the job's result."""
