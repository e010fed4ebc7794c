"""Readers for archives, landing directories, word lists and stored tables."""
