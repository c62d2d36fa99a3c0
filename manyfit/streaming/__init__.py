"""Structured Streaming jobs that incrementally update predictions, leaderboards and statistics."""
