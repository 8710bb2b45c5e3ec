"""Streaming and incremental jobs: each reads arriving files with
Structured Streaming and applies every micro-batch exactly once to a
committed table on shared storage."""
