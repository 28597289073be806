"""Operators that turn raw web text into training data for language models.

Spark partitions and shuffles the data, and NumPy handles one bounded batch at a time inside tasks.
The subpackage is pickled by value, so executors do not need it installed. Code that runs in a task
must therefore not depend on the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
