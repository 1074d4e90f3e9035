"""Access to the clinical tables of one folder, each read with its declared schema."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..catalogue import Catalogue
from ..schemas import SOURCE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str, landed: bool = False) -> DataFrame:
    """Read a source table with its declared schema (no inference).

    A plain table is ``<folder>/<name>.parquet``.  A landed table is the
    loaders' output, ``<folder>/<name>/day=.../``: it carries the ``day``
    partition column, which time filters use to prune whole days.
    """
    base = folder.rstrip("/")
    if landed:
        schema = T.StructType([*SOURCE_SCHEMAS[name].fields, T.StructField("day", T.DateType())])
        return spark.read.schema(schema).parquet(f"{base}/{name}")
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{base}/{name}.parquet")


@dataclass
class ClinicalTables:
    """Lazy handles on the source tables of one folder.

    Every property returns a fresh lazy DataFrame; nothing is read until an
    action, and Catalyst prunes columns and pushes filters into each scan.
    """

    spark: SparkSession
    folder: str
    landed: tuple = ()
    _catalogue: Catalogue | None = field(default=None, repr=False)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, landed=name in self.landed)

    @property
    def readings(self) -> DataFrame:
        return self.table("readings")

    @property
    def labs(self) -> DataFrame:
        return self.table("labs")

    @property
    def encounters(self) -> DataFrame:
        return self.table("encounters")

    @property
    def resp_orders(self) -> DataFrame:
        return self.table("resp_orders")

    @property
    def roster(self) -> DataFrame:
        return self.table("roster")

    @property
    def ledger(self) -> DataFrame:
        return self.table("ledger")

    @property
    def label_catalogue(self) -> DataFrame:
        return self.table("label_catalogue")

    @property
    def catalogue(self) -> Catalogue:
        if self._catalogue is None:
            self._catalogue = Catalogue.from_table(self.label_catalogue)
        return self._catalogue


def load_tables(spark: SparkSession, folder: str, landed: tuple = ()) -> ClinicalTables:
    """Tables of ``folder``; ``landed`` names those stored by day by the loaders."""
    return ClinicalTables(spark, folder, tuple(landed))


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """The enrolment roster as typed into a spreadsheet and saved as CSV with a
    header (patient number, study pseudonym, start, end).

    Every field is read as text under a declared schema, so record numbers
    keep their leading zeros; parsing and validation are the loader's job.
    A missing file is an error, as the roster is read afresh on every run.
    """
    return (spark.read.schema(SOURCE_SCHEMAS["roster"]).option("header", True).option("mode", "PERMISSIVE")
            .option("enforceSchema", True).csv(path))
