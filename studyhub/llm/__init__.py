"""Preparation of text corpora for training language models.

Each module holds one operator and the job that applies it to a table folder:
filtering (language, quality, urls), scanning (secrets, personal data,
licences, benchmark passages), near-duplicate detection (texts, vectors) and
packing documents into training sequences.
"""
