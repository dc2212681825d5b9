"""Operators that turn raw text into training data for language models.

The rest of the library never imports this package. Its operators read only the columns they specify and ignore extra
columns, regardless of name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
