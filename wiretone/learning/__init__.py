"""Machine learning models trained on article text, ratings and topic codes."""
