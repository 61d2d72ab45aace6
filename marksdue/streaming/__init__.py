"""Streaming jobs that process exports incrementally and resume from checkpoints."""
