"""Warehouse releases: dev-to-prod promotion and resuming an interrupted release."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillroll.marts.tables import STORE_PERFORMANCE
from tillroll.model import ORDERS
from tillroll.operators.frames import union_by_name
from tillroll.plans.build import build, describe_build
from tillroll.plans.trial import disposable_schema
from tillroll.quality.quarantine import accepted_in_folder, split_sources
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import generate_folder_path
from tillroll.sources.records import Journal
from tillroll.sources.warehouse import Warehouse


def promote_dev_to_prod(
    spark: SparkSession,
    sources: Sources,
    dev_schema: str | None = None,
    prod_schema: str | None = None,
    approved: bool | Callable[[DataFrame], bool] | None = None,
    report_folder: str | None = None,
) -> DataFrame:
    """Quarantine invalid rows, build and validate dev, then build prod from the same rows once approved.

    ``approved`` is a boolean, or a callback that receives the dev summary and blocks until there is a
    decision. A named prod schema requires explicit approval; a dry run in a scratch schema does not. If
    dev fails, :class:`BuildFailed` is raised and prod is left untouched. Returns the row count, passed
    checks and net sales of every relation in each environment that was built.
    """
    if dev_schema and prod_schema and dev_schema.lower() == prod_schema.lower():
        raise ValueError("Dev and prod must be different schemas.")
    if approved is None:
        approved = prod_schema is None

    def build_environment(environment: str, schema: str | None) -> DataFrame:
        warehouse = Warehouse.open(spark, schema)
        report = build(
            spark,
            accepted_sources,
            warehouse.name,
            report_folder,
            raise_on_failure=True,
        )
        return describe_build(warehouse, report).selectExpr(
            f"'{environment}' AS environment",
            "relation",
            "kind",
            "row_count",
            "checks_passed",
            "net_sales",
        )

    with disposable_schema(spark, "screened") as quarantine_warehouse:
        accepted_sources = split_sources(Feeds(spark, sources), quarantine_warehouse)
        dev_summary_df = build_environment("dev", dev_schema)
        if not (approved(dev_summary_df) if callable(approved) else approved):
            return dev_summary_df
        return union_by_name([dev_summary_df, build_environment("prod", prod_schema)])


def release(
    spark: SparkSession,
    sources: Sources,
    schema: str,
    folder: str,
    on_built: Callable[[str], None] | None = None,
) -> DataFrame:
    """Quarantine invalid source rows and build ``schema`` from the accepted rows. Returns the release journal.

    ``folder`` identifies the release and holds its journal, the accepted and rejected rows, and each
    attempt's build report. To resume, call again with the same folder from any process: completed
    jobs are skipped, and incomplete jobs rerun from the beginning.
    """
    journal = Journal(spark, f"{folder}/journal")
    quarantine_path = f"{folder}/screened"

    def run_quarantine() -> None:
        split_sources(
            Feeds(spark, sources), Warehouse.in_folder(spark, quarantine_path)
        )

    def run_build() -> None:
        accepted_sources = accepted_in_folder(spark, quarantine_path)
        build(
            spark,
            accepted_sources,
            schema,
            f"{folder}/reports",
            raise_on_failure=True,
            on_built=on_built,
        )

    journal.run_once("quarantine", run_quarantine)
    journal.run_once("build", run_build)
    return journal.entries()


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt of the recovery test."""


def rerun_from_failed(spark: SparkSession, sources: Sources) -> DataFrame:
    """Test failure recovery: interrupt a release mid-build, rerun it, and return the store performance mart.

    Runs on real data in a scratch schema to show that a resumed release matches an uninterrupted one.
    """
    warehouse = Warehouse.open(spark)
    folder = generate_folder_path(spark, "release")

    def fail_after_orders(relation: str) -> None:
        if relation == ORDERS.raw_name:
            raise _SimulatedFailure(f"Stopped after {relation} was written.")

    with suppress(_SimulatedFailure):
        release(spark, sources, warehouse.name, folder, on_built=fail_after_orders)
    release(spark, sources, warehouse.name, folder)
    return warehouse[STORE_PERFORMANCE.name]
