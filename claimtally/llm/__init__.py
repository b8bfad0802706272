"""Text corpus preparation for language model training: filtering, deduplication, scanning, mixing and sharding.

A corpus is a DataFrame with ``doc_id`` (long) and ``text`` columns. Unless an operator documents otherwise:

* null text is treated as an empty string, and a null ``doc_id`` is passed through;
* each input row produces one output row, so duplicates are preserved and empty input gives empty output;
* other columns are never read, and an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
