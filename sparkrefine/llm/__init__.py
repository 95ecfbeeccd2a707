"""Operators that prepare training data for language models. Nothing else in the library imports them.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Throughout this package, words
are delimited by ASCII whitespace, null text is treated as empty, and empty input produces empty output. Columns added
by an operator overwrite input columns of the same name; all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
