"""Harvest, report on and cluster a music catalogue with Apache Spark.

``plans`` and ``streaming`` contain the jobs. They are built from ``operators`` (DataFrame
transformations), ``functions`` (column expressions) and ``sources`` (schemas, readers and writers).
"""

__version__ = "0.1.0"
