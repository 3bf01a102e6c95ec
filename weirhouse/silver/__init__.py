"""The silver layer: typed, deduplicated tables built from exports, invoices and tweets."""
