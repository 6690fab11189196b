"""Structured Streaming jobs: continuous import, running error-type counts,
live activity and continuous log parsing."""
