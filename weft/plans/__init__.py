"""End-to-end jobs: each takes a SparkSession and the folder that holds the stored tables."""
