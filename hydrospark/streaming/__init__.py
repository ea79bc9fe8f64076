"""Structured Streaming jobs that keep tables current while the feed arrives."""
