"""Readers and writers: the stats topic (Kafka or a Parquet file stand-in), CSV export
folders and the stored tables."""
