"""Plan checks: no Python in curation or views, no decryption or key in reports, pushdown, no cross joins."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from carevault.contracts import BATCH_COLUMN
from carevault.functions.crypto import ColumnKey
from carevault.operators import  protect, quality
from carevault.plans import reporting, serving
from carevault.plans.serving import serve
from carevault.plans.workspace import session_key, work_folder
from carevault.sources.clinical import ClinicalSource
from carevault.sources.tables import table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "MapInArrow")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    """The physical plan, as Spark prints it (with its redactions)."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_curation_runs_without_python(spark, sf001):
    src = ClinicalSource(spark, sf001)
    key = ColumnKey.generate()
    for t in ("patients", "encounters", "observations"):
        plan = _plan(src.zone(t, key))
        assert not any(n in plan for n in PYTHON_NODES), t


def test_reports_never_decrypt_or_show_the_key(spark, sf001):
    key = session_key(spark)
    for fn in (reporting.condition_prevalence, reporting.condition_distinct_patients_by_age, reporting.medication_trend):
        plan = _plan(fn(spark, sf001))
        assert "aesdecrypt" not in plan.lower().replace("_", "")
        assert key.material.hex().upper() not in plan.upper()


def test_redacted_view_has_no_cipher_and_cleared_view_decrypts(spark, sf001):
    src = ClinicalSource(spark, sf001)
    key = ColumnKey.generate()
    zone = src.zone("patients", key)
    log = work_folder(spark, "plan-audit")
    redacted = _plan(serve(zone, src.catalog, "analyst", "patients", key, log)).lower().replace("_", "")
    assert "aesdecrypt" not in redacted and "aesencrypt" not in redacted
    cleared = _plan(serve(zone, src.catalog, "clinician", "patients", key, log)).lower().replace("_", "")
    assert "aesdecrypt" in cleared


def test_batch_filter_reaches_the_scan(spark, sf001):
    src = ClinicalSource(spark, sf001)
    df = quality.curate_rows(src.raw("encounters").filter(F.col(BATCH_COLUMN) == "2024-01-01"), src.contract("encounters"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date,2024-01-01)" in plan or "EqualTo(run_date,2024-01-01)" in plan


@pytest.mark.parametrize(
    "fn",
    [
        reporting.readmission_within_30_days,
        reporting.condition_cooccurrence,
        reporting.etl_metrics,
        reporting.orphan_references,
        reporting.late_arrivals,
        reporting.patient_activity_summary,
        serving.access_decisions,
        serving.access_matrix,
    ],
)
def test_no_cross_joins(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert not any(n in plan for n in CROSS_NODES)


def test_leak_scan_has_no_cross_join(spark, sf001):
    src = ClinicalSource(spark, sf001)
    key = ColumnKey.generate()
    needles = protect.phi_needles(src.raw("patients"), list(serving.NEEDLE_COLUMNS))
    scan = protect.phi_leak_scan({"patients": (src.zone("patients", key), src.contract("patients"))}, needles)
    assert not any(n in _plan(scan) for n in CROSS_NODES)
