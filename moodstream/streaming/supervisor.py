"""Keeping streams running: one that fails starts again from its checkpoint.

A source can break for a while: a file that is not there yet, a store that
does not answer.  A stream's checkpoint holds what it has finished, so a new
start neither loses nor repeats rows.  Streams that keep failing without
finishing a single batch are given up.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from threading import Event

from pyspark.errors import PySparkException
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

#: Seconds between looks at the running streams.
LOOK_EVERY = 0.2
LONGEST_PAUSE = 60.0


class _Kept:
    """One stream, how often it has failed since its last finished batch, and when to start it next."""

    def __init__(self, start: Callable[[], StreamingQuery]):
        self.start, self.query, self.failures, self.due = start, None, 0, 0.0
        self.done = False

    def look(self, pause: float, most_failures: int) -> None:
        if self.done or (self.query is None and time.monotonic() < self.due):
            return
        try:
            if self.query is None:
                self.query = self.start()
            elif self.query.isActive:
                return
            else:
                self._forget_failures()
                if self.query.exception() is not None:
                    raise self.query.exception()
                self.done = True
        except PySparkException as e:
            self.query, self.failures = None, self.failures + 1
            if self.failures > most_failures:
                raise
            wait = min(pause * 2 ** (self.failures - 1), LONGEST_PAUSE)
            log.warning("stream failed (%d in a row), next start in %.1f s: %s", self.failures, wait, str(e).split("\n")[0])
            self.due = time.monotonic() + wait

    def _forget_failures(self) -> None:
        if any(p["numInputRows"] for p in self.query.recentProgress):
            self.failures = 0


def supervise(
    starts: Sequence[Callable[[], StreamingQuery]], stop: Event | None = None, pause: float = 2.0, most_failures: int = 5
) -> None:
    """Run streams until all have reached their end, or until ``stop`` is set.

    Each function starts one stream on a checkpoint of its own, always the
    same one.  A stream that fails, or can't start yet, is started again after
    ``pause`` seconds, twice as long after each further failure.  The error is
    raised after more than ``most_failures`` in a row; the other streams are
    then stopped as well.
    """
    kept = [_Kept(start) for start in starts]
    try:
        while not all(k.done for k in kept) and not (stop and stop.is_set()):
            for k in kept:
                k.look(pause, most_failures)
            time.sleep(LOOK_EVERY)
    finally:
        for k in kept:
            if k.query is not None and k.query.isActive:
                k.query.stop()
