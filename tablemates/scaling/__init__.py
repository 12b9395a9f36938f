"""Skew-resistant utilities for data where a single key accounts for a large share of the rows."""
