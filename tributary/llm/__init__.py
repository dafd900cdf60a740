"""Operators that prepare text for training language models: deduplication, decontamination, tokenising and filtering."""
