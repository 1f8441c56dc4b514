"""Operators for preparing training data from a raw text corpus and searching its embeddings.

The text operators take a DataFrame with `doc_id` and `text`, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Each row is a separate document, even if its `doc_id` is null or the row is a duplicate.
- Operators that add columns preserve all other columns. An input column with the same name is overwritten.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle UDFs and their helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
