"""Preparing text for training language models: deduplication, filtering, mixing, token
counts, encoding, archives of web pages and vector search.

Functions that run inside tasks are shipped to the workers with the job, so the package
needs to be installed only where the session is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
