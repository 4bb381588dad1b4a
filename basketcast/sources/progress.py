"""Marker files that let a long-running job resume after an interruption."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from basketcast.sources import files

FINISHED = "finished"

logger = logging.getLogger(__name__)


class StageTracker:
    """Track the completed stages of a job's current attempt.

    An interrupted attempt is resumed. If the last attempt finished, or ``restart`` is set, a new
    attempt starts and every stage runs again.
    """

    def __init__(self, spark: SparkSession, progress_dir: str, restart: bool = False):
        self.spark = spark
        attempts = [
            int(name) for name in files.list_dir(spark, progress_dir) if name.isdigit()
        ]
        attempt = max(attempts, default=0)
        if restart or files.exists(
            spark, files.child(progress_dir, str(attempt), FINISHED)
        ):
            attempt += 1
        self.folder = files.child(progress_dir, str(attempt))
        self._mark("started")

    def is_done(self, stage: str) -> bool:
        """Return whether ``stage`` has completed in this attempt."""
        return files.exists(self.spark, files.child(self.folder, stage))

    def run(self, stage: str, stage_fn: Callable[[], object]) -> None:
        """Run a stage unless it has already completed in this attempt."""
        if self.is_done(stage):
            logger.info("stage %s is already done", stage)
            return
        logger.info("running stage %s", stage)
        stage_fn()
        self._mark(stage)

    def finish(self) -> None:
        """Mark the attempt as finished, so that the next run starts from the beginning."""
        self._mark(FINISHED)

    def _mark(self, name: str) -> None:
        files.touch(self.spark, files.child(self.folder, name))
