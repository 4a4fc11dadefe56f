"""Prepare a text corpus for language model training: deduplication, scoring, mixing, formatting and packing.

The operators follow the conventions described in ``documents``, and ``queries`` applies each to a data directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
