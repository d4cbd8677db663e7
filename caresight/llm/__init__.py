"""Building a language-model training corpus: scoring, cleaning, de-duplicating and mixing documents.

Each module holds one operator with its own general interface and a job over
the ``documents`` (or ``embeddings``) table. The functions that run inside
tasks travel to the executors by value, so nothing has to be installed there
beyond numpy, pyarrow and the tokenizer libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
