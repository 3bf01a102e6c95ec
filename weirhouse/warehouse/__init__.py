"""Incremental batch loading of the dimensional model into the warehouse."""
