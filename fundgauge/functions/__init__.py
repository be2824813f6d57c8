"""Column expressions for text parsing, date arithmetic, returns and labels.

An argument of type ``str`` is a column name or a SQL expression. Formulas are written as SQL
because every Column operator is a round trip to the JVM, and thousands of those take longer than
running a small report.
"""
