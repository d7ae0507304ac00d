"""Preparing text for language-model training, one module per operator.

Functions of this package that run in tasks are shipped by value, so executors
need ``numpy``, ``pyarrow`` and the libraries a module names, not this package.
"""

import sys

from pyspark import cloudpickle

from replaysafe import storage

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(storage)
