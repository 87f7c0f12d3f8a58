"""Structured Streaming jobs: request scoring and incremental payment behaviour."""
