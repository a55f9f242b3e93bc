"""Preparation of text corpora for training language models.

Functions that run inside Spark tasks are shipped by value, so executors need
Python, numpy and pyarrow (and pyahocorasick for benchmark items) but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
