"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer ID column and a text column, and handle edge cases
consistently:

* Null text is treated as an empty string. Operators that rewrite text preserve nulls.
* Rows with the same ID and text are treated as one document and all receive the same result.
* Rows with the same ID but different text are distinct documents.
* Rows with a null ID are scored normally, but are never compared with other rows.
* Other columns are passed through. An output column overwrites an input column of the same name.
* Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

from classbins.functions import sql, values
from classbins.plans import fences

# Pickle task code by value so the package does not need to be installed on the executors.
for _module in (sys.modules[__name__], fences, sql, values):
    cloudpickle.register_pickle_by_value(_module)
