"""Column expressions: general-purpose helpers and domain-specific functions for stored messages."""
