"""Preparing text for language-model training: labelling, deduplication, cleaning, counting, search and mixing."""
