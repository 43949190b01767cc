"""Column expressions for text, numbers, dates, movies and audiences."""
