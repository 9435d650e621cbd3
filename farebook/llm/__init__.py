"""Text corpus preprocessing for language model training.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` and returns
the same rows with its output columns added. An output column overwrites any input column with the
same name; all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need Farebook installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
