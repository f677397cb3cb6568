"""Generic ``DataFrame`` transformations with no market-specific logic.

Keys and column lists are plain column names; conditions and sort orders are Spark SQL strings. Each operator
documents how it handles skewed keys.
"""
