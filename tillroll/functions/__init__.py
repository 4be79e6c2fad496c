"""Column expressions, built as Spark SQL strings so that DataFrames and catalog views can share them."""
