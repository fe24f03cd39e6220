"""Structured Streaming jobs over topics: cleaning, validation counts, running totals,
audit logs, filters, and sinks to folders, topics and JDBC tables."""
