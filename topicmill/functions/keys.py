"""Helpers for grouping keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_sort_prefix(*keys: str) -> Column:
    """Return a hash of `keys` to use as the leading sort key when Spark sorts only to group equal keys.

    Spark compares an eight-byte prefix of the first sort key and falls back to a full row comparison on
    ties. Strings with a common prefix always tie, whereas their hashes rarely do.
    """
    return F.xxhash64(*keys)
