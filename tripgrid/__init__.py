"""tripgrid: hotel-booking and weather analytics on Spark.

The package is a set of plain DataFrame-to-DataFrame operators (``operators``),
column expressions (``functions``), readers and writers (``sources``), catalog and
keyed-table maintenance (``tables``), batch jobs (``plans``) and Structured
Streaming jobs (``streaming``).  Everything runs as Spark SQL plans; no operator
collects table data to the driver or evaluates Python per row.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "tables"]
