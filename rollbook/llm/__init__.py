"""Operators that turn raw text corpora into training data for language models.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Every operator reads only its
documented columns and ignores all others, regardless of name. Null text is treated as empty, and
empty input produces an empty result with the usual schema. Each operator documents how it handles
ties, duplicate rows and null ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
