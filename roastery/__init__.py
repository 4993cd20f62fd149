"""Sales analytics warehouse for a coffee-bean shop, built on Spark DataFrames.

Layers:

* ``sources``    -- reading the operational tables, JDBC databases and workbooks.
* ``functions``  -- column expressions shared by the models (text cleaning, codes,
  money rounding, surrogate keys, calendar arithmetic).
* ``operators``  -- pure DataFrame -> DataFrame transforms: staging models, marts,
  data-quality checks, change-data capture, analytics and approximate sketches.
* ``plans``      -- jobs that read and write layered tables: ingestion, the warehouse
  refresh with restart, the nightly run and incremental loads.
* ``streaming``  -- Structured Streaming versions of ingestion and the marts.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
