"""End-to-end jobs over a register directory. Each publishes its stages under ``root``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from creelhouse.operators.reshape import union_all
from creelhouse.report.indicators import AS_OF
from creelhouse.report.key_figures import headlines
from creelhouse.session import new_work_path
from creelhouse.sources.register import SourceCatalog
from creelhouse.sources.schemas import FEE_TYPE_TABLE, PAGE_TABLE
from creelhouse.storage.versions import Version
from creelhouse.warehouse.audit import audit_keys
