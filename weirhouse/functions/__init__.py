"""Column expressions for type conversion, text cleaning, dates and monetary amounts."""
