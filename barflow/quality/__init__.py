"""Data quality checks for the feed, the topic, the silver layer and the warehouse."""
