"""LLM training data preparation: extraction, filtering, deduplication, tokenisation and archives."""
