"""Text preprocessing for language model training: filtering, deduplication, scoring, mixing and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented
otherwise, null text is treated as empty, a null id is treated as a regular id, text is never truncated,
empty input produces empty output, and other columns are passed through. Output columns overwrite input
columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
