"""tillroll: retail and warehouse sales analytics on Spark.

The library turns landed sales rows (or raw monthly CSV drop files) into one
typed fact table and computes reports over it with the DataFrame API only.
Every report is a lazy ``DataFrame -> DataFrame`` function; callers own the
session, decide what to cache and where to write.
"""

__version__ = "0.1.0"
