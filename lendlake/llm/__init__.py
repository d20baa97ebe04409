"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of documents with an integer `doc_id` and a `text` column. The
following rules apply to all of them, in addition to those in their own docstrings:

- Null text is treated as an empty string, and texts are always processed in full.
- A null `doc_id` is allowed and sorts last. Ids need not be unique.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, regardless of name. An operator that adds columns to its input
  overwrites those with the same name and passes the rest through.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
