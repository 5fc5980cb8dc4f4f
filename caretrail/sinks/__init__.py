"""Writers for Parquet tables, exports, versioned tables and resumable runs."""
