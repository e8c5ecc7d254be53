"""Activity calendars: the days of an account as bits.

An account's days on which something holds (it was seen, logged in, had a low level)
are kept as one bit a day, in words of 32 days. Look-back spans, windows and label
horizons are then shifts and masks of a few integers, whatever the account did, and
an account's whole range of days is one row after one aggregation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_DAYS = 32


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def account_calendars(panel: DataFrame, first: _dt.date, last: _dt.date, marks: Mapping[str, Column],
                      values: Sequence[str] = ()) -> DataFrame:
    """One row per account with a row from ``first`` to ``last``.

    Each of ``marks`` becomes a column of words with a bit for every day on which its
    condition holds. With ``values``, ``days`` lists those columns of every day from
    ``first`` on, null where the account has no row; the panel has one row per
    account and day.
    """
    n_days = (last - first).days + 1
    at = F.datediff("dt", F.lit(first))
    bit = F.call_function("shiftleft", _long(1), at % WORD_DAYS)
    columns = []
    for name, holds in marks.items():
        words = [F.bit_or(F.when(holds & (F.shiftright(at, 5) == k), bit)) for k in range(-(-n_days // WORD_DAYS))]
        columns.append(F.array(*(F.coalesce(w, _long(0)) for w in words)).alias(name))
    if values:
        columns.append(F.map_from_entries(F.collect_list(F.struct(at, F.struct(*values)))).alias("days"))
    found = panel.where(F.col("dt").between(F.lit(first), F.lit(last))).groupBy("account_id").agg(*columns)
    if values:
        by_day = F.transform(F.sequence(F.lit(0), F.lit(n_days - 1)), lambda k: F.try_element_at("days", k))
        found = found.withColumn("days", by_day)
    return found


def day_bits(words: Column | str, first: Column, n_days: int | Column) -> Column:
    """Bits of up to 32 days from day number ``first`` on; the lowest is the first day."""
    words = F.col(words) if isinstance(words, str) else words
    word = F.shiftright(first, 5)
    low, high = (F.coalesce(F.get(words, word + k), _long(0)) for k in (0, 1))
    both = low.bitwiseOR(F.shiftleft(high, WORD_DAYS))
    n_days = F.lit(n_days) if isinstance(n_days, int) else n_days
    mask = F.call_function("shiftleft", _long(1), n_days) - 1
    return F.call_function("shiftrightunsigned", both, first % WORD_DAYS).bitwiseAND(mask)


def count_days(words: Column | str, first: Column, n_days: int) -> Column:
    """Number of marked days among ``n_days`` from day number ``first`` on."""
    count = F.lit(0)
    for done in range(0, n_days, WORD_DAYS):
        count = count + F.bit_count(day_bits(words, first + done, min(WORD_DAYS, n_days - done)))
    return count
