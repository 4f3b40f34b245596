"""Structured Streaming jobs: the publisher, the scorers and the live monitors."""
