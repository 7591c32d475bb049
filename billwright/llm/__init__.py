"""Text preprocessing for LLM training: extraction, filtering, deduplication and mixing.

All document and page operators follow these conventions:

- Each row is a separate document, even if its id is null or duplicated. Where order matters, rows
  are sorted by ascending id with nulls last, and ties are broken by a digest.
- Null text has no words or lines. Text is never truncated, regardless of length.
- Extra input columns pass through unchanged. An input column with the same name as an output
  column is overwritten.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
