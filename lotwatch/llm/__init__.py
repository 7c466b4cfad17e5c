"""Prepare crawled text as training data for language models.

The operators take a DataFrame with ``doc_id`` and ``text``, or with ``page_id``, ``url`` and
``html``. Operators that return their input rows pass other columns through, overwriting any that
share a name with an output column. Nothing else in Lotwatch imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need Lotwatch installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
