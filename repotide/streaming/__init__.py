"""Structured Streaming jobs: incremental loading of landed responses, request counts and repo activity."""
