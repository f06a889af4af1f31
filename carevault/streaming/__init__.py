"""Structured Streaming jobs: continuous landing, curation, audit following and report upkeep."""
