"""Operators that prepare a text corpus and its embeddings for training language models.

All operators share the same conventions. Arguments specify the input columns; other columns are
ignored. Output columns overwrite existing columns of the same name. Null text is treated as an
empty string, each text is processed in full, and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
