"""Access to the raw input tables of a close, one Parquet dataset per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "extract_lines", "package_rows", "journal_lines", "scope_lines", "extra_units",
    "company_currencies", "account_map", "fx_rates", "scope_aliases",
)


class InputTables:
    """The raw inputs found under ``root`` as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def extract_lines(self) -> DataFrame:
        return self.read("extract_lines")

    @cached_property
    def package_rows(self) -> DataFrame:
        return self.read("package_rows")

    @cached_property
    def journal_lines(self) -> DataFrame:
        return self.read("journal_lines")

    @cached_property
    def scope_lines(self) -> DataFrame:
        return self.read("scope_lines")

    @cached_property
    def extra_units(self) -> DataFrame:
        return self.read("extra_units")

    @cached_property
    def company_currencies(self) -> DataFrame:
        return self.read("company_currencies")

    @cached_property
    def account_map(self) -> DataFrame:
        return self.read("account_map")

    @cached_property
    def fx_rates(self) -> DataFrame:
        return self.read("fx_rates")

    @cached_property
    def scope_aliases(self) -> DataFrame:
        return self.read("scope_aliases")
