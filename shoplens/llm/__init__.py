"""Operators and a pipeline for preparing text corpora to train language models."""
