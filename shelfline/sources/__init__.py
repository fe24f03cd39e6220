"""Readers: tables, delimited files, JSON lines, text, topics and JDBC."""
