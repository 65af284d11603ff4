"""Spark jobs that measure and predict the effect of music on short-form video performance."""

__version__ = "0.1.0"
