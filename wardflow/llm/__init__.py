"""Preparation of language-model training text: cleaning, de-duplication, mixing, packing and output."""
