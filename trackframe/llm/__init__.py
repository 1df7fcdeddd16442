"""Operators that prepare a text corpus for training language models.

Input DataFrames have an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row is a separate document, even if it is a duplicate or its ``doc_id`` is null;
- other columns may have any name and contain nulls: reports drop them, filters pass them through unchanged;
- empty input produces an empty result with the usual schema.

The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
