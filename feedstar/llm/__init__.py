"""Operations that prepare a text corpus for language-model training.

Their functions travel to Spark's Python workers by value, so a notebook can
use them on a cluster whose machines do not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
