"""Preparing text collections for language-model training, at cluster scale."""
