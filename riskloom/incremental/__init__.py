"""Persisted tables that are updated incrementally from batches instead of being rebuilt."""
