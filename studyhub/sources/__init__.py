"""Readers and writers: table folders, the raw study store, landed pages, published tables."""
