"""Spark jobs for processing keyed event streams against changing reference tables."""

__version__ = "0.1.0"
