"""Operators that turn a corpus of documents into training data for language models.

Operators read only their documented columns, such as ``doc_id`` and ``text``, so extra input
columns cannot collide with internal ones. Null text is treated as an empty string. A word is a
run of characters other than ASCII whitespace (U+0020 and U+0009 to U+000D).
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
