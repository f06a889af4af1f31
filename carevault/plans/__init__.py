"""Jobs that read a folder of delivered tables and return (or write) results.

Every job takes ``(spark, folder)`` where ``folder`` holds the delivered
tables as ``<name>.parquet``.  Jobs that write use a working folder under the
session's checkpoint folder (``spark.checkpoint.dir``), a shared location on a
cluster, and return what they wrote read back.
"""
