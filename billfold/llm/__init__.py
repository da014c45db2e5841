"""Text corpus preparation for LLM training: profiling, filtering, deduplication, mixing and sharding.

Every operator takes a DataFrame with a `text` column, plus `doc_id` if it needs to identify documents. Unless
documented otherwise:

- each input row, including duplicates, is returned once with the output columns added;
- output columns overwrite input columns of the same name, and all other columns pass through unchanged;
- null text is treated as an empty string, and an empty input produces an empty result;
- each document is processed in full, using memory proportional to its length.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
