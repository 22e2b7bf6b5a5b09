"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with the columns `doc_id` and `text`. Unless its docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- `doc_id` may be null or duplicated, and every input row produces its own result;
- additional columns don't affect the result, regardless of their names;
- empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
