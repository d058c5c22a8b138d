"""Operators for preparing language-model training data: cleaning, de-duplicating, mixing and formatting text."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
