"""Reusable DataFrame operators for cleaning, encoding, fitting, scoring and evaluation."""
