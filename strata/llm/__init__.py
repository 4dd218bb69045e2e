"""Preparation of text corpora for training language models, each operator a Spark job over whole tables."""
