"""Structured Streaming jobs that keep bronze tables and running figures current."""
