"""fleetlens: vehicle GPS telemetry analytics on Spark.

Every operator is an ordinary ``DataFrame -> DataFrame`` transformation built
from Spark SQL functions, so the same code runs on batch tables and on
Structured Streaming.  Packages:

* ``sources``    topic archives / Kafka streams and CSV device-log exports
* ``functions``  column expressions: message decoding, number rules, grid cells
* ``operators``  filters, windowed statistics, location counts, rankings
* ``sinks``      keyed result tables and the Kafka publisher
* ``streaming``  the long-running stream jobs and their entry points
* ``plans``      whole jobs over a folder of tables, ``(spark, tables_dir)``
"""

__all__ = ["schema", "session"]
