"""Binary classifiers that predict whether a flight arrives late.

Each implements ``fit(train, features)``, ``score(frame)``, ``save(spark, path)`` and ``load(spark, path)``.
``score(frame)`` adds the predicted probability of delay as a ``score`` column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
