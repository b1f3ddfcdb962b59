"""Operators that turn raw text, pages, conversations and embeddings into training data.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so they are serialized with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
