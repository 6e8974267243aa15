"""streamlens: incident, text and event-stream analytics on Spark.

Plain functions from DataFrame to DataFrame (``operators``, ``functions``),
readers and writers (``sources``, ``sinks``), ready-made jobs over the
incident, feed, log, sentence, number-pair and ranking tables (``plans``),
and Structured Streaming jobs with checkpointed state (``streaming``).
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's functions by value when Spark sends them to Python workers.

    Executors then need only pandas and pyarrow, not an installed copy of
    this package.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
