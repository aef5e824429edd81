"""Preparation of text corpora for language models: cleaning, de-duplication,
scoring, segmentation and packing of documents, web pages and vectors."""
