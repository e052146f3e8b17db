"""Text corpus preprocessing for language model training.

Documents are rows with `doc_id` and `text` columns. Operators that add columns overwrite existing columns of the same
name, filters preserve the input columns, and all other columns pass through without being inspected.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
