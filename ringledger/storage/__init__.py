"""Storage layer: Parquet tables overwritten by date partition, CSV exports and work directories."""
