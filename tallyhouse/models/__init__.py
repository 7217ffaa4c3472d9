"""Models trained on and applied to the tables with Spark."""
