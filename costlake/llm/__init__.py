"""Preparation of text corpora for model training: cleaning, de-duplication, mixing and encoding."""
