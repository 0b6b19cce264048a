"""Writers: the day-partitioned Parquet lake and catalog tables and views."""
