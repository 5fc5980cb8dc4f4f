"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Operators return every input row with their output columns added. An input column with the same
  name as an output column is overwritten; all others pass through, regardless of name.
- Null text is treated as empty. Text is never truncated.
- Duplicate rows are treated as one document, and each receives that document's result.
- Rows with a null ID are not compared with any other row.
- Empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
