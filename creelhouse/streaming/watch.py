"""Watchers that republish a report when its input data or as-of date changes."""

from __future__ import annotations

import itertools
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import suppress
from datetime import date
from time import sleep
from typing import Generic, TypeVar

from pyspark.sql import DataFrame

from creelhouse.model.base import Model
from creelhouse.model.stored import MartModel
from creelhouse.operators.records import Records
from creelhouse.plans.refresh import Site
from creelhouse.report.activity import yearly_figures
from creelhouse.report.build import build_report
from creelhouse.report.fingerprint import count_fingerprint, published_fingerprint
from creelhouse.sources.schemas import CAMPAIGNS
from creelhouse.storage.versions import Draft, VersionedFolder
from creelhouse.streaming.batches import deduplicate_stream, publish_batches
from creelhouse.warehouse import conform

log = logging.getLogger(__name__)

INTERVAL_SECONDS = 30

Data = TypeVar("Data")


class Watcher(ABC, Generic[Data]):
    """Detects changes by comparing the data fingerprint and as-of date with the last report's.

    Both are stored with the report, so a restarted watcher resumes where it left off.
    ``clock`` returns the as-of date. It defaults to today, which rolls over at midnight.
    """

    def __init__(
        self, report: VersionedFolder, clock: Callable[[], date] = date.today
    ) -> None:
        self.report = report
        self.clock = clock

    @abstractmethod
    def _read(self) -> Data:
        """Read the current data."""

    @abstractmethod
    def _fingerprint(self, data: Data) -> DataFrame:
        """Return a single-row DataFrame with the ``fingerprint`` of the data."""

    @abstractmethod
    def _publish(self, data: Data, as_of: date, fingerprint: str) -> None:
        """Publish a report with the as-of date and fingerprint as its properties."""

    def check(self) -> str:
        """Poll once, republishing if needed. Return 'published', 'unchanged' or 'failed'."""
        try:
            data = self._read()
            as_of = self.clock()
            last = self.report.current()
            fingerprint = self._fingerprint(data).first().fingerprint
            if last and last.properties == {
                "as_of": as_of.isoformat(),
                "fingerprint": fingerprint,
            }:
                return "unchanged"
            self._publish(data, as_of, fingerprint)
        except Exception as error:
            log.error("the last report stays until the next try: %s", error)
            return "failed"
        log.info("report published for %s at fingerprint %s", as_of, fingerprint)
        return "published"

    def watch(
        self, interval: float = INTERVAL_SECONDS, checks: int | None = None
    ) -> None:
        """Poll every ``interval`` seconds, stopping after ``checks`` polls or when interrupted."""
        with suppress(KeyboardInterrupt):
            for iteration in itertools.islice(itertools.count(), checks):
                if iteration:
                    sleep(interval)
                self.check()


class SiteWatcher(Watcher[MartModel]):
    """Keeps the full report in sync with the published warehouse and marts."""

    def __init__(self, site: Site, clock: Callable[[], date] = date.today) -> None:
        super().__init__(site["report"], clock)
        self._site = site

    def _read(self) -> MartModel:
        return self._site.model()

    def _fingerprint(self, data: MartModel) -> DataFrame:
        return published_fingerprint(data)

    def _publish(self, data: MartModel, as_of: date, fingerprint: str) -> None:
        build_report(data, self.report, as_of, fingerprint=fingerprint)


class CampaignWatcher(Watcher[DataFrame]):
    """Stores a deduplicated stream of campaigns and keeps their ``yearly_figures`` up to date.

    ``model`` supplies the cards. Output is written to ``root``/campaigns and ``root``/report.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        model: Model,
        root: str,
        clock: Callable[[], date] = date.today,
    ) -> None:
        spark = stream_df.sparkSession
        super().__init__(VersionedFolder(spark, f"{root}/report"), clock)
        self.store = VersionedFolder(spark, f"{root}/campaigns")
        conformed_df = conform.campaigns(Records(stream_df, (CAMPAIGNS.id,))).frame
        self._new_campaigns = deduplicate_stream(conformed_df, [CAMPAIGNS.id])
        self._captains = model.card_captains()

    def _read(self) -> DataFrame:
        publish_batches(self._new_campaigns, self.store, _append).awaitTermination()
        return self.store.require()["campaigns"]

    def _fingerprint(self, data: DataFrame) -> DataFrame:
        return count_fingerprint({"campaigns": data, "cards": self._captains})

    def _publish(self, data: DataFrame, as_of: date, fingerprint: str) -> None:
        with self.report.publish(
            as_of=as_of.isoformat(), fingerprint=fingerprint
        ) as draft:
            draft.write("yearly_figures", yearly_figures(data, self._captains))


def _append(batch: DataFrame, draft: Draft) -> None:
    draft.write("campaigns", batch, append=True)
