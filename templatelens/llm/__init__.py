"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``; web pages are rows with ``page_id``, ``url`` and
``html``. A *word* is a run of characters other than ASCII whitespace, unless an operator says
otherwise. Operators ignore columns they do not reference, so extra columns cause no name conflicts.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
