"""Evaluate a classifier from its predictions."""
