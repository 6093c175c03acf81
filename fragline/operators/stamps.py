"""Time stamps added to records, with an injectable clock.

``stamp_ingest`` adds the send time (epoch seconds with a fraction) that the
producer writes into each message; ``stamp_processing`` adds the processing
time of a (micro-)batch and its ISO 8601 text.  By default both use
``current_timestamp()``, which is fixed for one query or one micro-batch; pass
``now`` (a Column or a ``datetime``) to fix the clock, as tests do.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _clock(now) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, datetime.datetime):
        return F.lit(now).cast("timestamp")
    return now


def stamp_ingest(df: DataFrame, now=None, column: str = "timestamp") -> DataFrame:
    """Add the send time as epoch seconds (DOUBLE, with fraction)."""
    return df.withColumn(column, F.unix_micros(_clock(now)) / F.lit(1e6))


def stamp_processing(df: DataFrame, now=None) -> DataFrame:
    """Add ``processing_time`` and ``processed_at``, its ISO 8601 text with the UTC offset."""
    t = _clock(now)
    return df.withColumns({"processing_time": t,
                           "processed_at": F.date_format(t, ISO_FORMAT)})
