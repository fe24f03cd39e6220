"""Writers: delimited and text files, JSON lines, topics and JDBC tables."""
