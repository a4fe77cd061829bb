"""Composed jobs: whole exports and the per-folder entry points."""
