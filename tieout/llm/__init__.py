"""Operators that prepare a text corpus for language-model training.

Nothing else in the library imports this package. Its functions are pickled by value and shipped with the tasks
that use them, so executors need numpy, pandas, pyarrow and zstandard, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
