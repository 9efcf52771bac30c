"""Spark-native card-transaction fraud engine.

The package loads landed transaction files and curated tables, validates and
weights training rows, fits and publishes random-forest models, scores
tables and streams of requests against a model registry, and audits the
storage notifications that trigger retraining. Every job is a DataFrame
plan; see the README for the list of jobs.
"""

__all__ = ["config"]
