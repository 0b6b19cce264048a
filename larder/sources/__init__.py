"""Readers: catalog tables by name, feed pages, the Parquet lake and the live feed."""
