"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text``. Other columns, regardless of name, are
ignored by reports and passed through unchanged by filters. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
