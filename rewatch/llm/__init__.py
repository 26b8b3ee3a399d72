"""Preparation of text for training language models, one module per operation."""
