"""Customer-facing outputs built from the raw exports: invoices and the product catalog."""
