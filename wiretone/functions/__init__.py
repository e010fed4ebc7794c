"""Column expressions for text, markup, dates and sentiment, using built-in Spark functions."""
