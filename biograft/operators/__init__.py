"""DataFrame transformations for extraction, matching and merging."""
