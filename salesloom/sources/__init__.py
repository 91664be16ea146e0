"""I/O for input tables, the warehouse, CSV files and intermediate results."""
