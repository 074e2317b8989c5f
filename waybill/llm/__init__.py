"""Operators that prepare a text corpus for training language models.

Each takes `documents`, a DataFrame with an integer `doc_id` and a string `text`. Unless documented
otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD;
- rows with a null id are dropped, since results could not reference them;
- other columns are never read, so their names and null values have no effect;
- texts are never truncated, regardless of length;
- empty input produces an empty result with the usual schema.

Intermediate tables are written under `spark.checkpoint.dir`, so every step tolerates executor
loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
