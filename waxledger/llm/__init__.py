"""Operators that prepare text for training language models.

Nothing else in the library depends on this package. Documents are rows with an integer ``doc_id``
and a ``text``. Unless an operator documents otherwise, null text is treated as empty, ids may be
null or duplicated, empty input produces empty output, and an output column replaces any input
column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
