"""Music catalogue analytics on Apache Spark: market and talent reports, popularity models and a dashboard."""
