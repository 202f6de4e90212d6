"""Readers and writers: Parquet warehouse tables, raw CSV feeds, report documents."""
