"""Text preprocessing for language model training: filtering, scanning, deduplication, tokenization and packing.

Nothing else in the library depends on this package. Its tasks run Python code that is pickled
by value, so executors need the third-party dependencies installed but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
