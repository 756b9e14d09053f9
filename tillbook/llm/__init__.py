"""Operators that prepare a text corpus for training a language model.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, they
preserve all input rows, including duplicates, and append their output columns, replacing input
columns of the same name. Texts are never truncated, and empty input produces an empty result.
Nothing else in tillbook depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that tillbook need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
