"""Structured Streaming jobs that consume the bet feed."""
