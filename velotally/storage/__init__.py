"""Storage layer: scratch tables, the warehouse catalog, the count lake and CSV exports."""
