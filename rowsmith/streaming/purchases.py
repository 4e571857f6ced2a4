"""Purchases that follow a click, matched while events arrive.

Each user's recent clicks and purchases are kept as state, on the user's own clock: the
newest time among events with smaller ids. Spark's watermark follows the newest event of
earlier batches, so with it, which events are late would depend on how they are batched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rowsmith.streaming.runner import DEFAULT_TRIGGER, start

HOUR = 3_600_000_000  # microseconds
WITHIN = HOUR
LATENESS = 24 * HOUR
LONG_AGO = -(1 << 62)

PAIRS = "user_id bigint, click_id bigint, click_ts timestamp_ntz, purchase_id bigint, purchase_ts timestamp_ntz"
# clock: newest time before the events of last_id; newest: that of all events so far
STATE = "clock bigint, last_id bigint, newest bigint, ids array<bigint>, times array<bigint>, clicks array<boolean>"


def on_time(ids: np.ndarray, times: np.ndarray, clock: int, last_id: int | None, newest: int, lateness: int) -> tuple[np.ndarray, int, int]:
    """Which events (sorted by id) aren't late, and the new clock and newest time.

    An event is measured against those with smaller ids only.
    """
    upto = np.maximum.accumulate(np.concatenate([[newest], times]))
    first = np.searchsorted(ids, ids)  # the first event of the same id
    before = np.where(ids == last_id, clock, upto[first]) if last_id is not None else upto[first]
    return times >= before - lateness, int(before[-1]), int(upto[-1])


def pairs_of(times: np.ndarray, click: np.ndarray, new: np.ndarray, within: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the click and the purchase of each pair with at least one new event; events are sorted by time."""
    c, p = np.flatnonzero(click), np.flatnonzero(~click)
    first, last = np.searchsorted(times[c], times[p] - within), np.searchsorted(times[c], times[p], side="right")
    n = last - first
    p = np.repeat(p, n)
    c = c[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)]
    fresh = new[c] | new[p]
    return c[fresh], p[fresh]


def click_purchases(events: DataFrame, within: int = WITHIN, lateness: int = LATENESS) -> DataFrame:
    """Pairs of a click and a purchase by the same user at most ``within`` microseconds later.

    ``events`` (event_id, ts, user_id, event_type) is a stream in order of event_id. Equal
    events count once; those without a user or a time, and other types, not at all. Events
    more than ``lateness`` older than an earlier one of their user are left out, and
    those that can't match any more are forgotten. A batch's clicks and purchases of one
    user must fit in a task, so limit the files or rows that a batch takes.
    """

    def match(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        clock, last_id, newest, *held = state.get if state.exists else (LONG_AGO, None, LONG_AGO, [], [], [])
        # Plain arrays: most users have few events in a batch, so pandas would take longer to make frames than to match.
        columns = [(b["event_id"].to_numpy("int64"), b["ts"].to_numpy("datetime64[us]").astype("int64"), (b["event_type"] == "click").to_numpy()) for b in batches]
        ids, times, click = map(np.concatenate, zip(*columns))
        order = np.argsort(ids, kind="stable")
        ids, times, click = ids[order], times[order], click[order]
        last = int(ids[-1])
        timely, clock, newest = on_time(ids, times, clock, last_id, newest, lateness)

        new = np.repeat([False, True], [len(held[0]), timely.sum()])
        ids, times, click = (np.concatenate([np.array(old, x.dtype), x[timely]]) for old, x in zip(held, (ids, times, click)))
        order = np.lexsort((new, click, ids, times))
        ids, times, click, new = ids[order], times[order], click[order], new[order]
        repeated = (np.diff(ids) == 0) & (np.diff(times) == 0) & (click[1:] == click[:-1])
        once = np.concatenate([[True], ~repeated])[: len(ids)]
        ids, times, click, new = ids[once], times[once], click[once], new[once]

        # Later events are no older than the clock less the lateness.
        kept = times + np.where(click, within, 0) >= clock - lateness
        state.update((clock, last, newest, ids[kept].tolist(), times[kept].tolist(), click[kept].tolist()))
        c, p = pairs_of(times, click, new, within)
        if len(c):
            at = times.astype("datetime64[us]")
            yield pd.DataFrame({"user_id": key[0], "click_id": ids[c], "click_ts": at[c], "purchase_id": ids[p], "purchase_ts": at[p]})

    own = events.where(F.col("event_type").isin("click", "purchase") & F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_id").isNotNull())
    users = own.select("user_id", "event_id", "ts", "event_type").groupBy("user_id")
    return users.applyInPandasWithState(match, PAIRS, STATE, "append", GroupStateTimeout.NoTimeout)


def click_purchase_stream(events: DataFrame, out: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append each purchase within an hour of a click to a Parquet sink, once, restarts included."""
    return start(click_purchases(events).writeStream.format("parquet").option("path", out), checkpoint, trigger)
