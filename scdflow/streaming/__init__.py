"""Structured Streaming jobs: the log as an unbounded source, landed, validated and merged per micro-batch."""
