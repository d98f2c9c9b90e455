"""Reusable DataFrame transformations, one module per domain."""
