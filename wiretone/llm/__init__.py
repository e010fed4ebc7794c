"""LLM training data preparation: filtering, deduplication and tokenization."""
