"""chartlake: a Spark-native warehouse for ranked album lists scraped from HTML pages.

Layers:

* bronze  - one row per album row of a fetched year page (``plans.bronze``)
* silver  - one row per distinct album chart entry (``plans.silver``)
* gold    - a star schema with dense, order-derived keys (``plans.gold``)

Every step is a ``DataFrame -> DataFrame`` function; ``plans`` composes them into the
jobs a data team schedules, and ``plans.queries`` exposes each job and report as a
function of ``(spark, tables_dir)`` over a folder of ``<table>.parquet`` inputs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
