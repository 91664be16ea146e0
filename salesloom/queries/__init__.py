"""Entry points for every job and dataset, each taking a Spark session and a folder of Parquet tables.

The input folder is read-only. Queries that write use a working copy of the warehouse in the
cluster's shared folder, and return the results read back from that copy.
"""
