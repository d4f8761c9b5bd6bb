"""Jobs that turn crawled pages and documents into training text for language models.

Extraction, quality and toxicity scoring, removal of repeated lines, documents
and private data, source mixing, packing, and vector search. Every job takes
and returns DataFrames; nothing else in the library imports this package.
"""
