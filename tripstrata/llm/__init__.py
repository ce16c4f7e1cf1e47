"""Preparation of text corpora for training language models.

| Module | Purpose |
| --- | --- |
| ``language`` | Identify languages with a byte-level convolutional network |
| ``quality`` | Score quality by nearest-neighbour voting over labelled documents |
| ``toxicity`` | Predict toxicity categories with a classifier chain |
| ``near_duplicates`` | Cluster near-duplicates by min-max hashing |
| ``decontamination`` | Find benchmark passages by Wu-Manber search |
| ``secret_scan`` | Detect credentials, scanning each distinct text once per rule version |
| ``search`` | Rank documents by BM25 with block-max WAND |
| ``mixing`` | Interleave sources at target weights by Pfair scheduling |
| ``sharding`` | Assign records to weighted shards by rendezvous hashing |
| ``token_shards`` | Store token ids as Re-Pair grammars, and read them back |
| ``token_counts`` | Count tokens by a two-tier lookup of pre-token lengths |
| ``collocations`` | Count phrases by multikey quicksort, and rank collocations |
| ``alignment`` | Align the tokens of two tokenizers by pointer jumping |

Documents are rows with a ``text`` and an integer ``doc_id``. An operator that adds columns overwrites
existing columns of the same name and preserves all others. Columns prefixed with ``_llm_`` are
also preserved, but cannot be used as keys. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
