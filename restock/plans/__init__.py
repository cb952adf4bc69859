"""Composed jobs: the ordering pipeline and the edit jobs, wired over the input tables."""
