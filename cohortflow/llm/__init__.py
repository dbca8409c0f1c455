"""Preparation of text corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame;
``queries`` applies them to a folder of tables.  Texts are always processed
whole, and a null text counts as empty.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that call them, so that
# executors don't need a copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
