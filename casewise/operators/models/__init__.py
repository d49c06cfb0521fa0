"""Classifier training and inference."""
