"""Broadcast models to executors that do not have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its class definitions.

    A plain broadcast pickles classes by reference only.
    """
    return spark.sparkContext.broadcast(_ModelPickleWrapper(model))


class _ModelPickleWrapper:
    """Wrapper that serializes a model with cloudpickle and unpickles as the model itself."""

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
