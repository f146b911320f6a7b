"""Prepare text corpora for training language models.

Cleaning: :mod:`.language_id`, :mod:`.url_filter`, :mod:`.license_scan` and :mod:`.secret_scan`.
Deduplication and decontamination: :mod:`.suffix_dedup`, :mod:`.jaccard_join` and :mod:`.decontamination`.
Embeddings: :mod:`.vector_search`, :mod:`.hard_negatives` and :mod:`.whitening`.
Dataset assembly: :mod:`.warc`, :mod:`.mixing` and :mod:`.sharding`.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
# This does not apply to broadcast variables, so they must not contain the package's own classes.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
