"""Prepare an LLM training corpus: identification, deduplication, filtering, mixing, token counting and packing."""
