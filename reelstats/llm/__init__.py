"""Operators that turn a raw text corpus into training data for language models.

Filtering: `licenses`, `toxicity`, `quality`. Deduplication: `simhash`, `passages`,
`embedding_dedup`. Search: `neighbours`. Output: `bpe`, `packing`, `sharding`.

Documents are DataFrames with ``doc_id`` and ``text``, embeddings with ``vec_id`` and ``embedding``.
Any other columns are ignored or passed through, regardless of name. Texts are never truncated,
and empty input produces an empty result. `queries` runs each operator on a data folder.

Spark handles all partitioning and shuffling; NumPy processes one bounded block at a time. That code
is pickled by value, so the package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
