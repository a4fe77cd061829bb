"""Structured Streaming jobs over commit history files and the ref push feed."""
