"""Operators that prepare a corpus of web documents for training language models."""
