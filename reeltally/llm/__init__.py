"""Text corpus preprocessing for LLM training. The rest of the library does not import this package.

Operators take a DataFrame with `doc_id` and `text` columns and handle edge cases consistently:

- Rows with a null `doc_id` are dropped. Null text is treated as an empty string, and invalid
  UTF-8 is replaced with U+FFFD.
- Rows with the same `doc_id` are one document, so they are never duplicates of each other.
- Text is never truncated. Empty input produces an empty result.
- Extra columns are ignored regardless of name. Functions that return the input documents
  pass those columns through unchanged.

If the session has no Arrow batch byte limit configured, the operators set it to 2 MB.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
