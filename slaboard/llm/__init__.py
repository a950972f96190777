"""Preparing text corpora for model training: filtering, scanning, de-duplication, tokens."""
