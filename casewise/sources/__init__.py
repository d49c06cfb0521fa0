"""Readers for the input tables, CSV exports and stored models."""
