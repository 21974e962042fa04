"""Training-data operators over tables of documents, pages and embeddings.

Each module holds one operator with its own interface; ``queries`` applies
them to a folder of tables and returns one result row per document, page or
neighbour. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Python tasks carry this package's functions with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
