"""Structured Streaming jobs with checkpointed progress and replay-safe sinks."""
