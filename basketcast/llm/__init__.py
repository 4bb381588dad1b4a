"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``. All operators handle edge cases consistently:

- Null text has no words, the same as empty text. Texts are never truncated.
- Every input row produces a result. Rows with the same ``doc_id`` but different text are distinct
  documents, and a null ``doc_id`` sorts last.
- Empty input produces an empty result with the same output schema.
- Extra columns never affect the result. Columns added by an operator overwrite input columns with
  the same name.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
