"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

Operators read only the columns they specify, so extra columns never cause name collisions. Unless
documented otherwise, each input row produces one output row: null text is treated as empty, null
or duplicate ids are passed through, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
