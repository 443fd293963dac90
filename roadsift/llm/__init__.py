"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions of DataFrames, with the job over the standard tables
(``documents``, ``pages``, ``embeddings``, ``labels``) beside it. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Ship this package to Python workers by value, so its functions run even where the package
# itself is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
