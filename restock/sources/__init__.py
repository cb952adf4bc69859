"""Readers of the input tables and of the message inbox."""
