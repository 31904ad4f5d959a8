"""Lightweight statistical sales models, fitted with Spark aggregations."""
