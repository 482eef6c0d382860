"""Structured Streaming jobs over the loot-drop stream."""
