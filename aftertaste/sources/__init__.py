"""Readers and writers for input tables, raw files, CSV exchange files and persisted tables."""
