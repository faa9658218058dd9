"""Structured Streaming versions of the reports, with checkpointed, restartable state."""
