"""Readers of the raw exports and code lists, and the warehouse stores."""
