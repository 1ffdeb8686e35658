"""Vehicle-data analytics on Spark.

The package grades driving behaviour in telemetry, turns diagnostic JSON
exports into relational tables, loads service logs, moves JSON records
between topics and tables, and decodes CAN frames against a DBC signal
catalog.  Every operator is a plain ``DataFrame -> DataFrame`` function, so
the same code serves batch and streaming inputs; the functions in
``fleetspark.plans`` wire operators to named tables in a folder.
"""

__version__ = "0.1.0"
