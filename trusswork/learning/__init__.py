"""Models trained on graph features with Spark MLlib and Spark SQL."""
