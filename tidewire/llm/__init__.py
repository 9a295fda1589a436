"""Preparation of training data for language models: filtering, de-duplication, mixing, packing."""
