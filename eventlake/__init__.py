"""eventlake: Spark jobs that turn raw event streams and CSV uploads into analytics tables.

Subpackages:

* ``functions`` -- column expressions (JSON, dates, text) used by every job.
* ``sources``   -- readers for the input tables and the catalog.
* ``operators`` -- DataFrame-to-DataFrame steps: routing, curation, cleansing, enrichment,
  publishing, de-duplication and reporting.
* ``sinks``     -- idempotent writers for the raw zone, dead letters, curated tables and stores.
* ``streaming`` -- Structured Streaming jobs over the same operators.
* ``plans``     -- end-to-end jobs, one function per query, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
