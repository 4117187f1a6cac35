"""Text corpus preprocessing for language model training.

Operators read only the columns they reference, usually ``doc_id`` and ``text``, and derive their
output from those. Any other input columns are ignored or passed through, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
