"""Structured Streaming jobs: cleaning, validation and running counts with checkpoints."""
