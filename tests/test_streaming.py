"""Streaming tests that restart each query between deliveries. The API key in the pages is fake."""

from __future__ import annotations

import itertools
import re
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from creelhouse.cli import main
from creelhouse.model.source import SourceModel
from creelhouse.sources.schemas import (
    CAMPAIGNS,
    CAPTURES,
    DELIVERY_COLUMNS,
    PAGE_COLUMNS,
)
from creelhouse.storage.versions import VersionedFolder
from creelhouse.streaming import watch
from creelhouse.streaming.batches import deduplicate_stream, read_parquet_stream
from creelhouse.streaming.finance import start_finance_stream, yearly_finance
from creelhouse.streaming.pages import pagination_progress
from creelhouse.streaming.zones import start_zone_weights_stream
from tests.support.awkward import FAKE_API_KEY
from tests.support.compare import assert_same_rows
from tests.support.failures import failing_after
from tests.support.registers import page, write_rows


class Inbox:
    def __init__(self, spark, path: Path, columns):
        path.mkdir()
        self.path = path
        self._columns = columns
        self._numbers = itertools.count()
        self.stream = read_parquet_stream(spark, str(path), columns, files_per_batch=1)

    def deliver(self, *rows) -> Path:
        file_path = self.path / f"{next(self._numbers)}.parquet"
        write_rows(file_path, self._columns, rows)
        return file_path


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda columns: Inbox(spark, tmp_path / "inbox", columns)


def campaign(name, year, revenue=None, **extra_fields):
    start = date(year, 5, 17) if year else None
    return {
        "campagne_id": name,
        "campagne_date_debut": start,
        "campagne_recette": revenue,
        **extra_fields,
    }


def test_pages_are_ingested_exactly_once_in_any_order(inbox, target):
    page_inbox = inbox(PAGE_COLUMNS)
    first_page = page(
        CAPTURES.name, 1, [{"apiKey": FAKE_API_KEY}], {"at": 1, "apiKey": FAKE_API_KEY}
    )
    last_page = page(CAPTURES.name, 2, [{"capture_id": "a"}, None])
    truncated_page = page(
        CAMPAIGNS.name, 1, [], body=f'{{"next": "?apiKey={FAKE_API_KEY}'
    )

    def ingest_pages(*pages):
        page_inbox.deliver(*pages)
        assert main(["stream", target.path, "pages", str(page_inbox.path)]) == 0
        return {
            row.dataset: row[3:8]
            for row in pagination_progress(target.require()).collect()
        }

    assert ingest_pages(last_page, truncated_page, last_page) == {
        CAPTURES.name: (1, 0, 2, 2, False),
        CAMPAIGNS.name: (1, 1, 0, None, False),
    }
    assert ingest_pages(first_page, last_page, truncated_page)[CAPTURES.name] == (
        2,
        0,
        3,
        2,
        True,
    )
    published = target.require()
    assert_same_rows(
        published["records"]
        .select("dataset", "page_no", "record_no", "record")
        .collect(),
        [
            (CAPTURES.name, 1, 1, '{"apiKey":"***"}'),
            (CAPTURES.name, 2, 1, '{"capture_id":"a"}'),
            (CAPTURES.name, 2, 2, "null"),
        ],
    )
    assert [row.fault for row in published["quarantine"].collect()] == ["bad_json"]
    assert not any(
        FAKE_API_KEY in str(published[table].collect()) for table in published.tables
    )


def test_corrections_replace_amounts_without_residual_error(
    spark, register, inbox, target
):
    initial_rows = [
        campaign("a", 2024, 1e22),
        campaign("b", 2024, 0.1),
        campaign("c", 2023, 5),
    ]
    campaigns_df = SourceModel(spark, register(campaigns=initial_rows * 2)).register[
        CAMPAIGNS
    ]
    delivery_inbox = inbox(DELIVERY_COLUMNS)

    def process_deliveries(*deliveries):
        delivery_inbox.deliver(
            *(
                record
                | {"delivery_id": delivery_id, "extracted_at": datetime(2026, 10, day)}
                for delivery_id, day, record in deliveries
            )
        )
        start_finance_stream(
            campaigns_df, delivery_inbox.stream, target
        ).awaitTermination()
        return {
            row.annee: row[1:3] for row in yearly_finance(target.require()).collect()
        }

    corrections = (5, 9, campaign("a", 2025, 7)), (6, 9, campaign("c", None))
    assert process_deliveries(*corrections) == {
        2024: (1, 0.1),
        2025: (1, 7),
        None: (1, None),
    }
    stale = (7, 8, campaign("c", 2023, 1))
    tied = (8, 9, campaign("a", 2025))
    assert process_deliveries(stale, tied, *corrections) == {
        2024: (1, 0.1),
        2025: (1, None),
        None: (1, None),
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_finance_stream_handles_extreme_magnitudes(
    spark, configure, register, inbox, target, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    initial_rows = [
        campaign(str(campaign_id), 2024, 1e-15) for campaign_id in range(20)
    ]
    campaigns_df = SourceModel(spark, register(campaigns=initial_rows)).register[
        CAMPAIGNS
    ]
    delivery_inbox = inbox(DELIVERY_COLUMNS)
    for delivery_id, (amount, expected_total) in enumerate(
        [(1e27, 1e27), (3e-15, 22e-15)]
    ):
        metadata = {"delivery_id": delivery_id, "extracted_at": datetime(2026, 10, 1)}
        delivery_inbox.deliver(campaign("7", 2024, amount, **metadata))
        start_finance_stream(
            campaigns_df, delivery_inbox.stream, target
        ).awaitTermination()
        published = target.require()
        (row,) = yearly_finance(published).collect()
        assert (row.campaigns, row.recette) == (
            20,
            pytest.approx(expected_total, abs=0, rel=1e-12),
        )
        assert published.tables["campaigns"].buckets.count(published.name) == 1


def test_exactly_once_despite_crash_before_or_after_publish(
    spark, register, inbox, target, tmp_path
):
    model = SourceModel(spark, register(campaigns=[campaign("trip", 2026)]))
    capture_inbox = inbox(CAPTURES.columns)

    def make_capture(name, *zone_ids):
        return {
            "capture_id": name,
            "capture_campagne_id": "trip",
            "capture_poids_entier_total": 10,
            "capture_zone_details": [
                {"zone_peche_id": zone_id} for zone_id in zone_ids
            ],
        }

    def run_stream(folder):
        start_zone_weights_stream(
            capture_inbox.stream, model, folder
        ).awaitTermination()
        return {
            row.zone_peche_id: row[2:] for row in folder.require()["totals"].collect()
        }

    assert run_stream(target) == {}
    capture_inbox.deliver(make_capture("a", "north", "south", "north"))
    with pytest.raises(StreamingQueryException):
        run_stream(failing_after("totals", target))
    assert run_stream(target) == {"north": (1, 5), "south": (1, 5)}

    # Campaign months were persisted on the first run, so the source table is not read again.
    Path(model.register.path(CAMPAIGNS.name)).unlink()

    # Simulate a crash between publishing and Spark's checkpoint commit.
    shutil.copytree(
        target.path, tmp_path / "crashed", ignore=shutil.ignore_patterns("commits")
    )
    capture_inbox.deliver(
        make_capture("a", "north", "south", "north"), make_capture("b", "north")
    )
    crashed_target = VersionedFolder(spark, str(tmp_path / "crashed"))
    assert run_stream(crashed_target) == {"north": (2, 15), "south": (1, 5)}


def test_watcher_republishes_only_on_new_rows_or_date_change(
    spark, register, inbox, tmp_path, monkeypatch
):
    model = SourceModel(
        spark, register(cards=[{"carte_id": "card", "capitaine_id": "p"}])
    )
    campaign_inbox = inbox(CAMPAIGNS.columns)
    first_campaign = campaign(
        "a", 2026, 10, campagne_benefice=1, campagne_carte_id="card"
    )

    def make_watcher(as_of=date(2026, 6, 30)):
        return watch.CampaignWatcher(
            campaign_inbox.stream, model, str(tmp_path / "out"), lambda: as_of
        )

    def read_yearly_figures():
        return make_watcher().report.require()["yearly_figures"].collect()

    campaign_inbox.deliver(first_campaign)
    assert make_watcher().check() == "published"
    campaign_inbox.deliver(first_campaign)
    assert make_watcher().check() == "unchanged"

    file_path = campaign_inbox.deliver(campaign("b", 2026, 5, campagne_benefice=2))
    original_bytes = file_path.read_bytes()
    file_path.write_bytes(bytes(len(original_bytes)))
    assert make_watcher().check() == "failed"
    assert read_yearly_figures() == [(2026, 1, 1, 10, 1)]
    file_path.write_bytes(original_bytes)
    assert make_watcher().check() == "published"
    assert read_yearly_figures() == [(2026, 2, 1, 15, 1.5)]

    sleep_calls = []
    monkeypatch.setattr(watch, "sleep", sleep_calls.append)
    make_watcher(date(2026, 7, 1)).watch(checks=2)
    assert sleep_calls == [30]
    assert len(make_watcher().report.superseded()) == 2


def test_deduplicate_stream_sends_only_keys_to_python(spark):
    df = spark.range(12, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS key", "'text' AS body"
    )
    deduplicated_df = deduplicate_stream(df.localCheckpoint(), ["key"])
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    (udf_inputs,) = re.findall(r"Arrow\w* \[?\w+\((.*?)\)", plan)
    assert re.fullmatch(r"key#\w+", udf_inputs)
    assert_same_rows(
        deduplicated_df.collect(), [(None, "text"), (1, "text"), (2, "text")]
    )
