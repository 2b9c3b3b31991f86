"""Operators that prepare text for training language models.

Functions that run inside Spark tasks are sent to the executors by value, so the
package has to be installed on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
