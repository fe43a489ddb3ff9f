"""Readers that type landed feeds, and the sink that publishes result tables."""
