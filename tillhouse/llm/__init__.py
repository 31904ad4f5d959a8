"""Operators that prepare a text corpus for training language models.

Every operator takes documents with a `doc_id` and a `text` column. Nothing else in the library
depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed. Task code must
# therefore not reference library modules outside this subpackage.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
