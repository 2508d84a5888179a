"""Output sinks: Parquet databases with atomic commits, and external vector databases."""
