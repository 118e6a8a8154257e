"""Text preparation for language model training: filter, deduplicate, decontaminate, score, count and pack.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Other columns may have any names.
Null text is treated as an empty string, and an empty input produces an empty result.

``quality``, ``pii`` and ``token_counts`` are column functions and ``urls`` evaluates each row independently,
so they accept null and duplicate ids. The other operators work across documents and first apply
``corpus.deduplicate_documents``, which drops rows with a null id and keeps one row per id.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
