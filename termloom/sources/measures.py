"""Row counts and other metrics observed during table writes, without an extra Spark job."""

from collections.abc import Callable, Mapping
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

_write_metrics: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def write_with_metrics(
    df: DataFrame,
    write: Callable[[DataFrame], DataFrame],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Call ``write`` on ``df`` and record the metrics for :func:`get_write_metrics`.

    ``write`` must store the rows and return a DataFrame that reads them back. Metrics are observed
    in the final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    exprs = (
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    )
    written_df = write(df.observe(observation, *exprs))
    _write_metrics[written_df] = observation.get
    return written_df


def get_write_metrics(df: DataFrame) -> dict:
    """Return ``rows`` and the other write metrics of ``df``, or an empty dict if it has none."""
    return _write_metrics.get(df, {})


def row_count(df: DataFrame) -> int:
    """Return the row count, triggering a Spark job only if no write metrics were recorded."""
    return get_write_metrics(df)["rows"] if get_write_metrics(df) else df.count()
