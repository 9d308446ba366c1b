"""Text preprocessing for language-model training: filtering, deduplication, mixing and encoding.

Nothing else in the library imports this package. Documents are DataFrames with ``doc_id`` and
``text``, plus ``source`` for some operators. Throughout, null text is treated as empty, *words* are
delimited by ASCII whitespace, and empty input produces empty output. Operators that return
documents pass other columns through, overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
