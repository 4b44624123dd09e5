"""Data sources and sinks: Parquet folders, databases, text dumps and the warehouse."""
