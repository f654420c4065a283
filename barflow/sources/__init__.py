"""Data sources and sinks: streams, lake tables, the warehouse and scratch storage."""
