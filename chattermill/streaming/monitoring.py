"""Progress and throughput logging for streaming jobs."""

import logging
import time
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from chattermill.analytics.throughput import GIB, MIB
from chattermill.streaming.event_time import unshift_timestamp

logger = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs each batch's input row count, throughput, observed metrics and rows dropped by the watermark.

    Spark drops late rows after partial aggregation, so ``late_counts`` is not a count of input records.
    """

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        logger.info("%s: started", event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        metrics = {
            "rows": progress.numInputRows,
            "rows_per_s": f"{progress.processedRowsPerSecond:.0f}",
        }
        for observed in progress.observedMetrics.values():
            metrics.update(observed.asDict())
        if progress.stateOperators:
            metrics["watermark"] = unshift_timestamp(progress.eventTime["watermark"])
            metrics["late_counts"] = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
        formatted_metrics = " ".join(
            f"{name}={value}" for name, value in metrics.items()
        )
        logger.info(
            "%s: batch %d %s", progress.name, progress.batchId, formatted_metrics
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            logger.error(
                "query %s failed: %s", event.id, event.exception.splitlines()[0]
            )


class ThroughputReporter:
    """Logs recent throughput whenever the published line count crosses a multiple of ``report_every``."""

    def __init__(
        self, report_every: int, clock: Callable[[], float] = time.perf_counter
    ) -> None:
        self._every = report_every
        self._clock = clock
        self._lines = self._bytes = 0
        self._reported = (clock(), 0, 0)

    def add(self, line_count: int, byte_count: int) -> None:
        """Record the number of lines and bytes published in a batch."""
        self._lines += line_count
        self._bytes += byte_count
        previous_time, previous_lines, previous_bytes = self._reported
        if self._lines // self._every == previous_lines // self._every:
            return
        now = self._clock()
        self._reported = (now, self._lines, self._bytes)
        logger.info(
            "kept %d lines in %.1f s: %.0f lines/s, %.2f MiB/s; %.2f GiB since the start",
            self._lines - previous_lines,
            now - previous_time,
            (self._lines - previous_lines) / (now - previous_time),
            (self._bytes - previous_bytes) / (now - previous_time) / MIB,
            self._bytes / GIB,
        )
