"""Column expressions using Spark's built-in functions: parsing, text, calendar and money."""
