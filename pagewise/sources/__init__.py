"""Sources and sinks: the given tables, landed JSON files, versioned Parquet tables, manifests,
quarantines and the paged remote source."""
