"""Operators for preparing large text collections as language-model training data."""
