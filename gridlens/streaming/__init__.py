"""Structured Streaming landings that keep keyed tables current."""
