"""Reusable operators: relational helpers, statistics and model stacking."""
