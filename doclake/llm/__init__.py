"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a ``text`` column. Those that compare rows also require an integer
``doc_id``. Null text is treated as empty. Output columns replace input columns of the same name,
and an empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
