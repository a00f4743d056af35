"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

These operators run Python code on executors. That code is pickled by value with each task, so executors need the
third-party dependencies but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
