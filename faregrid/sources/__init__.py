"""Where trips come from and where tables go: Parquet inputs, CSV files, JDBC, catalog layers, seeds."""
