"""Operators that turn a raw document corpus into language-model training data."""
