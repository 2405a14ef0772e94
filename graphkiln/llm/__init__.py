"""Operators that turn a web crawl into training data for language models.

======================  ====================================================================================
``warc``                write pages as WARC archives, and read archives in parallel splits
``url_filter``          allow or block URLs by site rules and wildcard patterns
``html_text``           extract the main text from HTML pages
``quality_rules``       evaluate text quality against a table of thresholds
``quality_classifier``  score text quality using a trained model and site reputation
``near_duplicates``     cluster near-duplicate documents
``secret_scan``         detect and redact credentials
``mixing``              interleave sources in target proportions
``bpe``                 encode text to token ids and decode it back
``top_k``               run an exact top-k vector search for each query
======================  ====================================================================================

Operators that add columns preserve all input rows and columns, but overwrite any column named like an output column.
Multi-pass operators take a :class:`graphkiln.storage.Workspace`, which must stay open while their result is being
read. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
