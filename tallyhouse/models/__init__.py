"""Models fitted with Spark. Parameters that grow with the data stay in tables and are joined, not collected."""
