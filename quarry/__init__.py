"""quarry: Spark-native analytics jobs for applied data science on large tables.

Sub-packages:

* ``sources``    readers and writers for the raw tables (Parquet, CSV, JSON).
* ``functions``  column expressions (text cleaning, safe arithmetic, parsing).
* ``operators``  ``DataFrame -> DataFrame`` building blocks (features, ranking,
                 metrics, matching, time series, model preparation).
* ``plans``      whole jobs over a folder of tables, one module per domain.
* ``streaming``  Structured Streaming jobs over the event log.
"""

from quarry.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
