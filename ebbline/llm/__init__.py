"""Text corpus preprocessing for language model training.

=================== ==========================================================================
`html_extraction`   main content extraction from web pages, using boosted trees over DOM nodes
`quality`           quality filtering with rule statistics and an isolation forest
`simhash`           near-duplicate detection using bit-sliced fingerprint comparison
`fingerprints`      Order MinHash signatures, whose similarity tracks edit distance
`pii`               PII detection, using boosted trees to classify candidate spans
`scoring`           log probability of each text under a PPM byte model and a word model
`mixing`            source resampling to target weights, using Pareto order sampling
`bpe`               byte-pair encoding and decoding with a given vocabulary
`chat`              conversation expansion into one training example per assistant turn
`sharding`          equal-sized shards, using sampled range boundaries
=================== ==========================================================================

Each operator maps DataFrames to DataFrames; `queries` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
