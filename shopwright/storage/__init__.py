"""Storage layer: documented Parquet tables with schema contracts, written with Spark's native writers."""
