"""Column expressions: HTML, JSON, URL and text functions built on Spark built-ins."""
