"""The warehouse: eleven dimensions, four fact tables, two bridge tables and data quality checks."""
