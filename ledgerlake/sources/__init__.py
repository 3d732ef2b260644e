"""Reading landing folders and bronze, listing folders, and versioned or append-only Parquet tables."""
