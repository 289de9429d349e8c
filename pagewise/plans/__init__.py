"""Jobs: each takes a SparkSession and a data folder, and returns the job's result DataFrame."""
