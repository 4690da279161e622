"""Operators that turn a raw text corpus into language-model training data.

Every operator takes DataFrames and returns a DataFrame.  Unless it says otherwise, an
operator reads the columns it names (``doc_id``, ``text``, ...) and ignores all others, so
extra columns never clash with its own; a null text counts as an empty one; an empty table
gives an empty result; and ``doc_id`` identifies a document, so repeated rows of one
document get the same answer.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so it need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
