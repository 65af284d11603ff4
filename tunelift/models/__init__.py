"""Models fitted with Spark ML, and the reports that use them."""
