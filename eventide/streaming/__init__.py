"""Structured Streaming jobs: stateful counts, keyed state and timers, lateness replays and
two-stream reconciliation."""
