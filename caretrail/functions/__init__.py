"""Column expressions for parsing dirty text, calendar arithmetic and clinical labels.

Like Spark's built-in functions, each takes columns or column names and returns a column.
"""
