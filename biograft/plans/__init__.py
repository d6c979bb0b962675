"""End-to-end jobs, from input paths to persisted output."""
