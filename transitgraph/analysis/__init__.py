"""Reports on the feed and its graphs. Each takes a SparkSession and either an input directory or a ``Railway``."""
