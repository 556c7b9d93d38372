"""Helpers for capturing every physical plan a job executes, including those of intermediate actions."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[Callable[[], list[str]]]:
    """Record the plans of actions and writes. Yield a function that returns and clears the calling thread's plans."""
    thread_state = threading.local()

    def wrap_action(action: Callable, get_df: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            vars(thread_state).setdefault("plans", []).append(
                get_physical_plan(get_df(target))
            )
            return action(target, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "toArrow"):
            patch.setattr(
                ClassicDataFrame,
                name,
                wrap_action(getattr(ClassicDataFrame, name), lambda df: df),
            )
        for name in ("parquet", "save"):
            patch.setattr(
                DataFrameWriter,
                name,
                wrap_action(getattr(DataFrameWriter, name), lambda writer: writer._df),
            )
        yield lambda: vars(thread_state).pop("plans", [])
