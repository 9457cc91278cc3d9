"""Column expressions shared by the analyses. All of them are built from Spark SQL functions."""
