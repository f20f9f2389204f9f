"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
