"""Reusable DataFrame transformations: cleaning, aggregation, SQL and skew-safe primitives."""
