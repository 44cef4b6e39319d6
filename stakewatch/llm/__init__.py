"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string, and empty input
produces empty output. IDs may be null or duplicated. Operators that add columns overwrite existing
columns of the same name and pass all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
