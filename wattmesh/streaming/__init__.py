"""Structured Streaming versions of the load: running load counts, merging landed files
into the current tables as they arrive, and matching customers as they arrive."""
