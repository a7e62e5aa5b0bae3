"""Prepare text for training language models: filter, deduplicate, scan, score, format and mix it.

Nothing else in visitlake depends on this package. Its Python task code is pickled by value, so
executors need numpy, pandas, pyarrow and xxhash, but do not need visitlake installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
