"""Utilities for computing exact results without single-task bottlenecks or hot-key skew."""
