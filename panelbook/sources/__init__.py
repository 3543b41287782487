"""Readers and writers for the paginated API, landed pages, CSV snapshots and Parquet stores."""
