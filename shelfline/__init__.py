"""shelfline: cleaning and analytics for book-listing crawls, reading-app actions,
exported listing files and housing listings, in batch and as streams, on Spark.

Everything is a function from DataFrame to DataFrame (``operators``), from Column
to Column (``functions``), a reader (``sources``), a writer (``sinks``), a whole
job over a folder of tables (``plans``) or a streaming job (``streaming``).
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
