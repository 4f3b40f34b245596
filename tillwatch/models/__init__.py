"""Boosted-tree models: training, tuning, registry, scoring and explanation."""
