"""Operators that turn raw web pages and documents into training data for language models.

Documents have the columns `doc_id` and `text`. Operators that add columns preserve all input rows
and columns, overwriting any input column with the same name as a new one. All other operators read
only the columns they specify.
"""

from pyspark import cloudpickle

import quayside

# Pickle model code and its helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(quayside)
