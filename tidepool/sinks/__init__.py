"""Writers: versioned snapshots, keyed merges, incremental appends, partitioned exports."""
