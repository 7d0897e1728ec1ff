"""Predefined jobs and reports. Each takes a SparkSession and data folder and returns a DataFrame.

Queries that write output use a scratch folder on shared storage and return the data read back.
Where a result can be expressed in SQL, a `.sql` file of the same name next to the code provides
the DuckDB equivalent.
"""
