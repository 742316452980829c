"""Raw data sources: Parquet extracts and manually maintained CSV files, always read with explicit schemas."""
