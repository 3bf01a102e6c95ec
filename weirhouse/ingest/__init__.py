"""Ingest source data: extract it, split it by channel, land the files and load them into bronze."""
