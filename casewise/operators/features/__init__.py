"""Feature statistics and feature selection."""
