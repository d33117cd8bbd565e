"""Readers of the landed inputs and their first typed forms."""
