"""Checkpointed Structured Streaming jobs that apply each micro-batch exactly once."""
