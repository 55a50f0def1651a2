"""smogscope: air-quality analytics as composable Spark DataFrame jobs.

The library turns raw air-quality readings (per-county AQI samples with an
epoch-millisecond time) into calendar statistics, rankings, week-over-week
and year-over-year change reports, word counts over station logs, and
validated ingests of nested monitoring exports and raw CSV lines.

Every job is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and fuses the work into whole-stage generated code.

Layout:

* ``functions``  - column expressions (UTC calendar fields, US week numbers,
  strict integer parsing, token extraction, number formatting).
* ``operators``  - reusable DataFrame operators (filters, grouped means,
  arg-min/arg-max extremes, neighbour changes, ranking, sketches, merges).
* ``sources``    - declared schemas, readers and writers (tables, CSV lines,
  JSON exports, text reports, weekly-mean CSV files, versioned tables).
* ``plans``      - the analyses themselves, one function per result table.
* ``streaming``  - Structured Streaming versions of the ingest and
  aggregation jobs, with checkpoints and idempotent sinks.
* ``jobs``       - entry points taking ``(spark, data_dir)`` that read the
  tables under ``data_dir`` and return the result DataFrame.
* ``session``    - session builder and per-run scratch folders under the
  shared ``spark.checkpoint.dir``.

``python -m smogscope list`` shows the jobs; ``python -m smogscope <job>
<data_dir>`` runs one (``--out`` saves the result, ``--explain`` prints its plan).
"""

__version__ = "0.1.0"
