"""Load and maintain a retail star schema from full source snapshots, on plain Apache Spark."""
