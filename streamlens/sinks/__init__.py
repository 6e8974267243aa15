"""Writers: text reports, snapshots, Parquet folders and catalog tables."""
