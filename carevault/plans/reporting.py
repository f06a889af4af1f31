"""Report and analytics jobs over a folder of delivered clinical tables.

Reports follow the curated-zone discipline: the three marts and their
variants read curated rows in stored form (PHI encrypted, joined through
keyed tokens), so they never see plaintext patient links.  The analytics
jobs that output patient links are for PHI-cleared use and read the
curated plaintext rows directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carevault.contracts import BATCH_COLUMN, CLINICAL_TABLES
from carevault.operators import clinical, linkage, marts, profiling
from carevault.operators.protect import PATIENT_TOKEN
from carevault.plans.curation import Zone, today, write_mart
from carevault.plans.workspace import checkpoint_dir, session_key, work_folder
from carevault.sources.clinical import ClinicalSource

CHILD_TABLES = ("conditions", "medications", "observations", "procedures")


def _zone_current_patients(src: ClinicalSource, key) -> DataFrame:
    return marts.current_patients_zone(src.zone("patients", key))


# The three reports and their variants -------------------------------------------------


def _publish(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Store a report in a new zone under today's date and return what is stored."""
    return write_mart(spark, Zone(work_folder(spark, "zone")), name, report, today())


def condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    src = ClinicalSource(spark, folder)
    key = session_key(spark)
    return marts.condition_prevalence(src.zone("conditions", key), _zone_current_patients(src, key), key.token_key())


def mart_condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, "condition_prevalence", condition_prevalence(spark, folder))


def condition_distinct_patients_by_age(spark: SparkSession, folder: str) -> DataFrame:
    src = ClinicalSource(spark, folder)
    key = session_key(spark)
    return marts.condition_distinct_patients(src.zone("conditions", key), _zone_current_patients(src, key), key.token_key())


def join_conditions_patients(spark: SparkSession, folder: str) -> DataFrame:
    src = ClinicalSource(spark, folder)
    key = session_key(spark)
    return marts.conditions_with_birth_year(src.zone("conditions", key), _zone_current_patients(src, key), key.token_key())


def mart_encounter_volume(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, "encounter_volume", marts.encounter_volume(ClinicalSource(spark, folder).current("encounters")))


def encounter_volume_history(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly encounter report as of every delivered batch date."""
    src = ClinicalSource(spark, folder)
    curated = src.curated("encounters")
    batches = [r[0] for r in curated.select(BATCH_COLUMN).distinct().collect()]
    return marts.encounter_volume_history(curated, batches)


def medication_trend(spark: SparkSession, folder: str) -> DataFrame:
    return marts.medication_trend(ClinicalSource(spark, folder).curated("medications"))


def mart_medication_trend(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, "medication_trend", medication_trend(spark, folder))


def medication_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return marts.medication_monthly_trend(ClinicalSource(spark, folder).curated("medications"))


def condition_patient_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    src = ClinicalSource(spark, folder)
    key = session_key(spark)
    return marts.condition_patient_reach_approx(src.zone("conditions", key), PATIENT_TOKEN)


# Clinical analytics --------------------------------------------------------------------


def patient_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    src = ClinicalSource(spark, folder)
    return clinical.patient_activity_summary(
        src.current("patients"), src.current("encounters"), {t: src.curated(t) for t in CHILD_TABLES}
    )


def condition_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.condition_cooccurrence(ClinicalSource(spark, folder).curated("conditions"))


def first_condition_onset(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.first_condition_onset(ClinicalSource(spark, folder).curated("conditions"))


def readmission_within_30_days(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.readmissions(ClinicalSource(spark, folder).current("encounters"))


def observation_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.observation_value_quantiles(ClinicalSource(spark, folder).curated("observations"))


def medication_cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.medication_cost_summary(ClinicalSource(spark, folder).curated("medications"))


def encounter_class_volume(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.encounter_class_volume(ClinicalSource(spark, folder).current("encounters"))


def latest_observation_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.latest_observation_per_patient(ClinicalSource(spark, folder).curated("observations"))


def active_medications_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.active_medications_by_month(ClinicalSource(spark, folder).curated("medications"))


def observation_code_volume(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.observation_code_volume(ClinicalSource(spark, folder).curated("observations"))


def procedure_volume_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.procedure_volume_by_year(ClinicalSource(spark, folder).curated("procedures"))


# Linkage and risk --------------------------------------------------------------------------


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_dir(spark)
    return linkage.identity_clusters(ClinicalSource(spark, folder).current("patients"))


def quasi_identifier_risk(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.quasi_identifier_risk(ClinicalSource(spark, folder).current("patients"))


# Data-quality profiles ---------------------------------------------------------------------


def _raws(src: ClinicalSource):
    return {t: (src.raw(t), src.contract(t)) for t in CLINICAL_TABLES}


def etl_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.etl_metrics(_raws(ClinicalSource(spark, folder)))


def required_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.required_null_profile(_raws(ClinicalSource(spark, folder)))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_report(_raws(ClinicalSource(spark, folder)))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    src = ClinicalSource(spark, folder)
    return profiling.conflicting_duplicates(src.raw("patients"), src.contract("patients"))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    src = ClinicalSource(spark, folder)
    raws = _raws(src)
    return profiling.orphan_references(raws["patients"], raws["encounters"], {t: raws[t] for t in CHILD_TABLES})


def child_encounter_consistency(spark: SparkSession, folder: str) -> DataFrame:
    src = ClinicalSource(spark, folder)
    return profiling.child_encounter_consistency(src.current("encounters"), {t: src.curated(t) for t in CHILD_TABLES})


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    src = ClinicalSource(spark, folder)
    return profiling.date_format_profile({t: src.raw(t) for t in CLINICAL_TABLES})


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    src = ClinicalSource(spark, folder)
    return profiling.late_arrivals({t: src.raw(t) for t in ("encounters", *CHILD_TABLES)})


def onset_before_birth(spark: SparkSession, folder: str) -> DataFrame:
    src = ClinicalSource(spark, folder)
    return profiling.onset_before_birth(src.curated("conditions"), src.current("patients"))
