"""Structured Streaming jobs: rankings, visits, windows and communities kept current."""
