"""aeolis: Spark DataFrame operators for regularly sampled plant measurements.

The worked example is wind-farm generation and curtailment: half-hourly per-plant
and per-complex feeds that land as monthly CSV files, a registry of the plants an
owner cares about, a snowflake warehouse built from them, data-quality checks, and
reports of generation and lost energy.

Subpackages:

- ``functions``  column expressions (codes, name keys, reading times, percentages)
- ``sources``    landed CSV files, registry, Parquet tables, month selection
- ``operators``  cleaning, scoping, joins, dimensional model, quality, reports
- ``plans``      the pipeline stages wired together over stored tables
- ``streaming``  incremental ingestion and continuously maintained aggregates
"""

__version__ = "0.1.0"
