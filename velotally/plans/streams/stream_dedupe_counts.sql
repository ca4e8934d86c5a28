SELECT DISTINCT * EXCLUDE (source_file, loaded_at) FROM strategic_counts
