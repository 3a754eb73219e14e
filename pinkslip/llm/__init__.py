"""Operators that turn a web crawl into training data for language models.

Nothing else in the library imports this package. Several of its operators run numpy inside tasks. Their code
is pickled by value, so executors need numpy, pyarrow, xxhash and tokenizers installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
