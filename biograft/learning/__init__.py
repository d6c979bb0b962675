"""Models trained on the curated table, the dump and manual labels."""
