"""Data sources and sinks: plain tables, keyed tables, Kafka topics and scratch storage."""
