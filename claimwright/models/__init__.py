"""Claims models trained and scored with Spark."""
