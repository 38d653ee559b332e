"""Turn crawled text into training data: extraction, filtering, deduplication, tokenization and packing.

Operators read either the ``doc_id`` and ``text`` columns of a DataFrame, or ``page_id``, ``url`` and ``html``.
Other columns are ignored regardless of name, unless they are requested as passthrough columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
