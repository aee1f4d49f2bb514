"""Writers: per-station forecast CSV files and versioned archives."""
