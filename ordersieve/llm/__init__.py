"""Operators that turn a web crawl into training data for language models.

Documents are DataFrames with `doc_id` and `text` columns. Operators that evaluate documents add
columns to their input so they can be chained, replacing any existing column of the same name.
Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import ordersieve

# Pickle the library by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(ordersieve)
