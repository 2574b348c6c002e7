"""Boosted-tree sales models: persistence, training, scoring, attribution and price optimization."""
