"""Readers and writers: named tables, delimited/CSV/JSON/vector text, JDBC,
message folders or Kafka, and dataset maintenance (snapshots, increments,
compaction, inventories, catalog loads)."""
