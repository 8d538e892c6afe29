"""LLM training data preparation: crawl ingestion, filtering, deduplication, decontamination and packing.

Nothing else in the library imports this subpackage.
"""
