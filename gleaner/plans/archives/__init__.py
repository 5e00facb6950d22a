"""Loading and auditing web archives."""
