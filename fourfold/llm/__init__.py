"""Operators that prepare text for training language models.

Each module holds one operator. Python that runs on executors is shipped with its job
(pickled by value), so executors need NumPy and PyArrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
