"""Data quality reports for the feed, the Kafka topic and the three post tables."""
