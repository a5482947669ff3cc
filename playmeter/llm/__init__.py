"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and archiving.

Operators take a DataFrame with ``doc_id`` and ``text`` (or ``page_id``, ``url`` and ``html``). Unless
documented otherwise, they all follow these conventions:

* Null text is treated as empty, and text is never truncated.
* Ids may be null or duplicated. Reports return one row per input row, so empty input gives empty output.
* Reports ignore extra columns and filters pass them through unchanged, whatever their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, Arrow and xxhash installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
