"""Operators that prepare a text corpus for language model training. See README.md in this directory.

Each operator reads only the columns listed in its docstring and ignores all others, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only the numerical libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
