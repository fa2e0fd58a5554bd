"""Gap filling for sparse time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lag, lead, sequence, when


def fill_series_gaps(
    df: DataFrame,
    step: str,
    by: Sequence[str] = (),
    zeros: Sequence[str] = (),
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add a row for every integer ``step`` missing from a series.

    ``df`` has one row per series and day, month or quarter, so the calendar bounds the window size.
    Each series spans its own first to last step unless ``first`` or ``last`` extends the range.
    In added rows, the ``zeros`` columns are 0 and other measures are null. Each row generates the
    steps up to the next row, which avoids joining a calendar table.
    """
    window = Window.partitionBy(*by).orderBy(step)
    current_step = col(step)
    start = (
        current_step
        if first is None
        else when(lag(current_step).over(window).isNull(), first).otherwise(
            current_step
        )
    )
    stop = coalesce(
        lead(current_step).over(window) - 1, current_step if last is None else last
    )

    def fill_column(name: str) -> Column:
        if name == step:
            return col("_step")
        if name in by:
            return col(name)
        return when(col("_step") == current_step, col(name)).otherwise(
            0 if name in zeros else None
        )

    return (
        df.withColumns({"_start": start, "_stop": stop})
        .withColumn("_step", explode(sequence("_start", "_stop")))
        .select(*[fill_column(name).alias(name) for name in df.columns])
    )
