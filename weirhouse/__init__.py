"""A retail lakehouse on Spark that loads exports, invoices and tweets into a validated star-schema warehouse."""

__version__ = "0.1.0"
