"""voltmap: zone-by-month analytics for siting electric-vehicle chargers, on Spark.

The package cleans untidy open-data exports (report grids, locale numbers,
inconsistent place names, wide daily sensor rows), conforms them into a
zone-by-month star schema, audits keys and coverage, and scores zones,
forecasts demand and prices payback.  Every job is a DataFrame plan that
Spark optimises and distributes; nothing passes whole through the driver.

Layout:
    sources    readers for the raw tables, CSV exports and report grids; sinks
    functions  column expressions: name folding, locale numbers, power text, ranges
    operators  reusable DataFrame operators: current readings, joins, ids, checks
    plans      table-building jobs and reports, one function per published table
    streaming  incremental versions of the air-quality and registry summaries
"""

__version__ = "0.1.0"
