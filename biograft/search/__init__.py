"""Full-text indexing and ranked retrieval, implemented with joins and aggregations."""
