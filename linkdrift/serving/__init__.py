"""The read service: validated read-only SQL over the published tables, and category lookups."""
