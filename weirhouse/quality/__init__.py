"""Data quality audits for data loss, duplicates and inconsistencies in the sources."""
