"""Operators for preparing language-model training text: token files, quality, duplicates, leaks and personal data."""
