from __future__ import annotations

import csv
import html
import re
from datetime import date
from pathlib import Path

import pytest

from creelhouse.model.source import SourceModel
from creelhouse.report import activity
from creelhouse.report.indicators import AS_OF


def test_export_writes_single_sorted_csv_in_french_format(spark, register, target):
    special_char_id = 'a;"b"\r\né'
    campaigns = [
        {
            "campagne_id": campaign_id,
            "campagne_date_debut": start,
            "campagne_date_fin": AS_OF,
        }
        for campaign_id, start in {
            "late": date(2026, 6, 1),
            special_char_id: date(2026, 5, 31),
        }.items()
    ]
    model = SourceModel(spark, register(campaigns=campaigns))
    with target.publish() as draft:
        activity.export_active_campaigns(draft, activity.active_campaigns(model, AS_OF))
    csv_path = Path(draft.path, activity.ACTIVE_CAMPAIGNS_CSV)
    assert csv_path.read_bytes().startswith(
        b'\xef\xbb\xbf"campagne_id";"capitaine_id";'
    )
    assert csv_path.read_bytes().endswith(
        b'\r\n"late";"";"01/06/2026";"30/06/2026";"29";"";""\r\n'
    )
    with csv_path.open(encoding="utf-8-sig", newline="") as csv_file:
        first_column = [row[0] for row in csv.reader(csv_file, delimiter=";")]
    assert first_column == ["campagne_id", special_char_id, "late"]
