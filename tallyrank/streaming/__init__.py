"""Streaming and incremental jobs: continuously maintained counts and article tables."""
