"""Row counts collected while writing to a sink, without an extra pass over the data."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class RowCounter:
    """Counts the rows at one point in a query during its first action.

    Place the observation after the last shuffle. Spark counts tasks in the final stage exactly once, whereas
    an earlier stage may be recomputed after executor loss.
    """

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a row count observation attached."""
        return df.observe(self._observation, F.count("*").alias("rows"))

    @property
    def count(self) -> int:
        """The observed row count. Blocks until the action completes."""
        return self._observation.get["rows"]
