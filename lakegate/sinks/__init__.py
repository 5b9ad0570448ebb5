"""Writers: month-replacing Parquet partitions, append-only logs, bounded CSV pieces."""
