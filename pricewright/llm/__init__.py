"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Unless
documented otherwise:

- null text is treated as empty, and texts of any length are processed without truncation;
- every input row produces one output row, including duplicate rows and rows with null ids;
- other columns pass through, except that an output column replaces one of the same name;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
