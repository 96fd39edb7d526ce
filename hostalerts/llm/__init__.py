"""Preparation of text corpora for model training: cleaning, deduplication,
tokenisation, packing and search, each as a function from DataFrame to DataFrame."""
