"""Corpus preprocessing for language-model training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless its docstring says otherwise:

- Null text is treated as empty. A null ``doc_id`` is preserved and sorts last.
- Texts are processed in full. Task memory scales with the longest text, not the table size.
- Each input row produces one output row, and duplicate rows produce identical results.
- Other columns are never read, so their names cannot collide. Functions that return documents
  keep all input columns; the others return ``doc_id`` and their own output columns.
- Empty input produces empty output.

All randomness is derived from row hashes, so output is deterministic across task retries.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
