"""A hand-sized batch with worked-out results: curation counts and the three reports.

All rows are made up for the test.
"""

from __future__ import annotations

import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carevault.contracts import BATCH_COLUMN
from carevault.operators import quality
from carevault.sources.tables import catalog

BATCH = "2020-03-01"

PATIENTS = """Id,BIRTHDATE,SSN,FIRST,LAST,ADDRESS,PHONE
p1,1980-12-31,999-00-0001,Ana,Reyes,"1 Main St, Apt 2",555-0101
p1,1980-12-31,999-00-0001,Ana,Reyes,9 Oak Ave,555-0101
p2,2015-06-01,999-00-0002,Zoë,Okafor,,
p3,1950-03-15,,Sam,Lee,3 Elm St,555-0103
p4,1975-07-04,999-00-0004," ",Kim,4 Pine St,555-0104
"""

ENCOUNTERS = """Id,PATIENT,START
e1,p1,2020-01-01T09:00:00Z
e1,p1,2020-01-01T09:00:00Z
e2,p1,2020-01-31T23:30:00-05:00
e3,p2,2020-02-10T12:00:00Z
e4,,2020-02-11T12:00:00Z
"""

CONDITIONS = """START,PATIENT,ENCOUNTER,CODE,DESCRIPTION
2020-01-01,p1,e1,C1,Flu
2020-01-01,p1,e1,C1,Flu
2020-01-31,p1,e2,C1,Flu
2020-02-10,p2,e3,C1,Flu
,p2,e3,C2,Asthma
2014-05-01,p2,e3,C3,
2020-03-01,p3,e9,C1,Flu
2020-03-02,p1,e2,,Flu
"""

MEDICATIONS = """PATIENT,ENCOUNTER,CODE,DESCRIPTION
p1,e1,M1,Aspirin
p1,e2,M1,Aspirin
p1,e2,M1,Aspirin
p2,e3,M2,Ibuprofen
p2,e3,M3,Albuterol
p2,,M2,Ibuprofen
"""

OBSERVATIONS = """PATIENT,ENCOUNTER,CODE
p1,e1,O1
p1,,O2
"""


def _csv(spark, text):
    """Read CSV text the way a header-only, all-text CSV read does: empty fields are null, spaces kept."""
    pdf = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False)
    pdf = pdf.replace({"": None})
    rows = [tuple(r) for r in pdf.itertuples(index=False, name=None)]
    schema = ", ".join(f"{c} string" for c in pdf.columns)
    return spark.createDataFrame(rows, schema).withColumn(BATCH_COLUMN, F.lit(BATCH))


@pytest.fixture(scope="module")
def batch(spark, sf001):
    cat = catalog(spark, sf001)
    tables = {
        "patients": _csv(spark, PATIENTS),
        "encounters": _csv(spark, ENCOUNTERS),
        "conditions": _csv(spark, CONDITIONS),
        "medications": _csv(spark, MEDICATIONS),
        "observations": _csv(spark, OBSERVATIONS),
    }
    return cat, tables


def test_conflicting_patient_keeps_smallest_row(batch):
    cat, tables = batch
    rows = quality.curate_rows(tables["patients"], cat.contract("patients")).filter("Id = 'p1'").collect()
    assert [r.ADDRESS for r in rows] == ["1 Main St, Apt 2"]


def test_blank_is_a_value_and_null_is_not(batch):
    cat, tables = batch
    valid = {r.Id for r in quality.validate_required(tables["patients"], cat.contract("patients")).collect()}
    assert valid == {"p1", "p2", "p4"}
    rejects = quality.quarantine_rejects(tables["patients"], cat.contract("patients")).collect()
    assert [r.Id for r in rejects] == ["p3"]
    assert rejects[0]._reject_reason == "missing one of required fields: ['Id', 'BIRTHDATE', 'SSN', 'FIRST', 'LAST']"


def test_reject_reason_texts(spark, sf001):
    cat = catalog(spark, sf001)
    assert cat.contract("encounters").reject_reason == "missing one of required fields: ['Id', 'PATIENT', 'START']"
    assert cat.contract("conditions").reject_reason == "missing one of required fields: ['PATIENT', 'ENCOUNTER', 'CODE']"
