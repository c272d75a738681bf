"""Prepare text corpora for LLM training: filtering, deduplication, scanning and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Operators
that add columns overwrite input columns of the same name and pass all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
