"""tessera: click-log ETL, keyed tables, stream monitors and models on Spark.

Every public function takes and returns DataFrames (or writes them), so the
work runs as ordinary Spark plans: scans, projections, shuffles, windows and
`pyspark.ml` estimators.  The sub-packages are:

- ``sources``: readers and writers for text, CSV, JSON, JDBC, message folders
  and dataset maintenance (compaction, snapshots, increments, inventories).
- ``operators``: table-to-table jobs: log cleaning, relational reports,
  member cleaning, keyed-cell tables, review text and stored pages.
- ``functions``: column-expression helpers shared by the operators.
- ``streaming``: session and device-risk monitors, and stream ingestion.
- ``ml``: churn, vector, recommendation and sentiment models.
- ``plans``: ready-made jobs that read the named tables of a folder and run
  one of the above end to end.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
