"""larder: a Spark-native product-catalog ELT and analytics library.

The library reads a paged JSON product feed, lands records in a day-partitioned
Parquet lake, appends them to a raw catalog table, builds a typed staging view
and a product dimension, runs declarative data checks, and answers catalog,
feed-health and history questions over the same tables.  Every job is a
DataFrame plan; Spark does the distributed work.
"""

__version__ = "0.1.0"
