"""Text preprocessing for language-model training: filtering, deduplication, privacy, chat formats and tokenization.

``documents`` defines the conventions shared by all operators, and ``queries`` applies each to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its third-party dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
