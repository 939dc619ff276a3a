"""Reusable DataFrame operators behind the data products."""
