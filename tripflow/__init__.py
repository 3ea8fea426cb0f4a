"""tripflow: taxi trip analytics on Spark.

The library profiles raw trip files, validates them with configurable rules,
derives time, speed, tip and payment features, joins trips to the zone lookup
and produces demand and revenue reports. Every step is a lazy DataFrame
function built from Spark's own operators, so the same code runs on a laptop
in local mode and on a cluster; the stage jobs in :mod:`tripflow.plans` write
their outputs as Parquet and CSV.

Package layout:

* :mod:`tripflow.schema` -- column layouts of raw, clean and featured trips.
* :mod:`tripflow.sources` -- readers for the trip feed and the zone lookup,
  table and CSV writers.
* :mod:`tripflow.functions` -- column expressions: validation rules, features,
  exact money arithmetic and half-up rounding.
* :mod:`tripflow.operators` -- cleaning, enrichment, zone join, reports,
  profiling and derived shares.
* :mod:`tripflow.plans` -- batch stage jobs and incremental monthly upkeep.
* :mod:`tripflow.streaming` -- Structured Streaming versions of the jobs.
* :mod:`tripflow.catalog` -- every job as a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
