"""terrapulse: farm sensor analytics on Spark.

Cleans raw farm registry and sensor reading lines, builds daily statistics
per farm and sensor, finds runs of dry soil days and grades them as alerts,
and produces roll-ups, quality counters and lineage, in batch, incremental
and streaming form.
"""

__version__ = "0.1.0"
