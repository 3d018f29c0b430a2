"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id, text, lang, source``) or of
chat events. Functions that run on executors are shipped by value, so workers need numpy and
pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
