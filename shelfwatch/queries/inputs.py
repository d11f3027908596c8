"""Helpers for reading input tables and deriving warehouse layers on demand."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.layers import gold, silver
from shelfwatch.plans.rebuild import rebuild
from shelfwatch.schemas import WAREHOUSE_TABLES, Table
from shelfwatch.sources.tables import (
    RECALL_REPORTS,
    REPORT_FEED,
    STATE_POPULATION,
    read_input,
)
from shelfwatch.storage.scratch import new_scratch_path
from shelfwatch.storage.warehouse import Warehouse

SCORECARD_INPUTS = (*silver.FIRM_INPUTS, *gold.FIRM_YEAR_INPUTS)


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in ``folder`` and the datasets derived from them."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self.folder, table)

    def reports(self) -> DataFrame:
        """Read the bulk-loaded raw reports."""
        return self.read(RECALL_REPORTS)

    def feed(self) -> DataFrame:
        """Read the feed of reports published after the bulk load."""
        return self.read(REPORT_FEED)

    def populations(self) -> DataFrame:
        """Read the lookup table of state names and populations."""
        return self.read(STATE_POPULATION)

    def recalls(self, *columns: str) -> DataFrame:
        """Build silver recalls with only the recall number, ingestion metadata and ``columns``."""
        return silver.recalls(self.reports(), columns)

    def hazard_mart(self) -> DataFrame:
        """Build the hazard mart."""
        return build_hazard_mart(self.recalls(*gold.HAZARD_MONTH_INPUTS))

    def state_mart(self) -> DataFrame:
        """Build the state mart."""
        return build_state_mart(
            self.recalls(*gold.STATE_YEAR_INPUTS), self.populations()
        )

    def scorecard(self) -> DataFrame:
        """Build the firm mart."""
        return build_firm_mart(self.recalls(*SCORECARD_INPUTS))

    def firm_trend(self) -> DataFrame:
        """Build the firm mart without the firm dimension attributes."""
        return gold.firm_trend(
            gold.firm_year_totals(self.recalls(*gold.FIRM_YEAR_INPUTS))
        )

    def built_warehouse(self, *tables: Table) -> Warehouse:
        """Build a scratch warehouse with the given tables, defaulting to all eight."""
        warehouse = create_scratch_warehouse(self.spark)
        rebuild(
            warehouse,
            self.reports(),
            self.populations(),
            tables=tables or WAREHOUSE_TABLES,
        )
        return warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def build_firm_mart(recalls: DataFrame) -> DataFrame:
    """Build the firm mart from the given recalls."""
    return gold.build_firm_scorecard(
        gold.firm_year_totals(recalls), silver.build_firm_dimension(recalls)
    )


def build_state_mart(recalls: DataFrame, populations: DataFrame) -> DataFrame:
    """Build the state mart from the given recalls and state populations."""
    return gold.build_state_year_mart(gold.state_year_totals(recalls), populations)


def build_hazard_mart(recalls: DataFrame) -> DataFrame:
    """Build the hazard mart from the given recalls."""
    return gold.build_hazard_month_mart(gold.hazard_month_totals(recalls))
