"""The relational model: table definitions, constraints and publishing."""
