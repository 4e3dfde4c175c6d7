"""Sentiment classifiers: pipeline stages, solvers, persistence and evaluation."""
