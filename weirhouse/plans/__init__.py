"""End-to-end builds that run the layer jobs in dependency order."""
