"""End-to-end jobs, from input files to persisted output. Each is safe to rerun after an interruption."""
