"""Counters gathered while a job runs, without a second pass."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation


def observed_counts(df: DataFrame, name: str, action: Callable[[DataFrame], object], **metrics: Column) -> dict:
    """Run ``action`` on ``df`` while counting ``metrics``; return their values.

    The metrics are computed by the same tasks that feed the action, so a
    validating write also yields its counters.
    """
    obs = Observation(name)
    action(df.observe(obs, *[m.alias(k) for k, m in metrics.items()]))
    return obs.get
