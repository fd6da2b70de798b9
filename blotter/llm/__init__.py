"""Preparing language-model training text: filtering, deduplication, mixing, formatting, encoding."""
