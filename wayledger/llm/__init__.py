"""Preparation of text corpora for training language models.

The operators filter, deduplicate, mix and tokenize documents, and search their embeddings. Each
takes DataFrames and returns one; `queries` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow and regex but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
