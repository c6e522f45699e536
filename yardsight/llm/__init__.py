"""Operators for preparing text corpora: filtering, de-duplication, mixing, packing, archives."""

import sys

from pyspark import cloudpickle

# Tasks bring this package's code along, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
