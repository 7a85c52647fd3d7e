"""Operators that turn a text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Each operator reads only the columns it
specifies, so other columns can have any name. Reused intermediate tables are materialized under
``spark.checkpoint.dir``, where they survive executor loss. They are not cleaned up because the
lazily evaluated result still reads from them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
