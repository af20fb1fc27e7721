"""Sources and sinks: table scans, CSV text, landing listings, partitioned Parquet."""
