"""Structured Streaming jobs over rollouts as they arrive."""
