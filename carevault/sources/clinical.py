"""The clinical tables of one data folder, with their curated and current forms.

``ClinicalSource`` reads raw deliveries and derives, lazily:

* ``curated(t)``: valid rows deduplicated within each batch (plaintext);
* ``current(t)``: one row per key from its greatest batch (patients, encounters);
* ``zone(t)``: curated rows as the curated zone stores them, PHI encrypted and
  with the helper columns reports join on (see ``operators.protect``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carevault.contracts import Catalog, TableContract
from carevault.functions.crypto import ColumnKey
from carevault.operators import protect, quality
from carevault.sources.tables import catalog, table


class ClinicalSource:
    def __init__(self, spark: SparkSession, folder: str, cat: Catalog | None = None):
        self.spark = spark
        self.folder = folder
        self.catalog = cat if cat is not None else catalog(spark, folder)

    def contract(self, name: str) -> TableContract:
        return self.catalog.contract(name)

    def raw(self, name: str) -> DataFrame:
        self.contract(name)
        return table(self.spark, self.folder, name)

    def valid(self, name: str) -> DataFrame:
        return quality.validate_required(self.raw(name), self.contract(name))

    def curated(self, name: str) -> DataFrame:
        return quality.curate_rows(self.raw(name), self.contract(name))

    def current(self, name: str) -> DataFrame:
        return quality.current_rows(self.raw(name), self.contract(name))

    def zone(self, name: str, key: ColumnKey) -> DataFrame:
        """Curated rows in stored form: PHI encrypted, helper columns added."""
        return protect.to_zone(self.curated(name), self.contract(name), key)
