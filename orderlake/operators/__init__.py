"""Reusable relational, incremental, quality and approximate operators."""
