"""Reusable DataFrame operators: frames, reshaping, lookups and integrity checks."""
