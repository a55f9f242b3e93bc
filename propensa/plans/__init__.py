"""Jobs: each function takes a SparkSession and the folder holding the input
tables, plus optional anchors, and returns the job's result DataFrame."""
