"""Operators that prepare text, vector and web tables for language-model training."""
