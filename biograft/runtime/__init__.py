"""Shared runtime utilities: scratch storage, size-aware joins, skew-safe ordering and file access."""
