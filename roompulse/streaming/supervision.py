"""Manage a job's streaming queries as a group, stopping all of them when any terminates or fails."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.streaming import StreamingQuery

_POLL_SECONDS = 0.02


def start_queries(query_iter: Iterable[StreamingQuery]) -> list[StreamingQuery]:
    """Collect queries from a generator that starts them. If one fails to start, stop those already started."""
    queries: list[StreamingQuery] = []
    try:
        for query in query_iter:
            queries.append(query)
    except BaseException:
        stop_queries(queries)
        raise
    return queries


def stop_queries(queries: Sequence[StreamingQuery]) -> None:
    """Stop any of the given queries that are still running."""
    for query in queries:
        query.stop()


def supervise(
    queries: Sequence[StreamingQuery], until: Callable[[], bool] = lambda: False
) -> None:
    """Block until a query terminates or ``until`` returns true, then stop all queries. Query failures propagate."""
    try:
        while not until() and not any(
            query.awaitTermination(_POLL_SECONDS) for query in queries
        ):
            pass
    finally:
        stop_queries(queries)


def catch_up(queries: Sequence[StreamingQuery]) -> None:
    """Block until the queries have processed all currently available data."""
    for query in queries:
        # Call twice: the first call may return based on a file listing that started just before it.
        query.processAllAvailable()
        query.processAllAvailable()


def drain(queries: Sequence[StreamingQuery]) -> None:
    """Process all available data, then stop the queries."""
    with ThreadPoolExecutor(1) as pool:
        catch_up_future = pool.submit(catch_up, queries)
        supervise(queries, until=catch_up_future.done)
        catch_up_future.result()
