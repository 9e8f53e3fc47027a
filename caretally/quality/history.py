"""Run history and regression detection for the check suites."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lit, when

from caretally.models.layers import Layers
from caretally.operators.frames import union_all
from caretally.quality.suites import all_suites, run_suite
from caretally.sources.warehouse import Table, Warehouse


def record_run(layers: Layers, run_date: date) -> None:
    """Run all suites as of ``run_date`` and overwrite only that date's history partition."""
    results = []
    for suite, sections in all_suites(run_date).items():
        info_checks = [
            check.name
            for section in sections
            for check in section.checks
            if check.informs
        ]
        count_status = when(col("issue_count") == 0, "PASS").otherwise("ISSUE")
        status = when(col("check_name").isin(info_checks), "INFO").otherwise(
            count_status
        )
        results.append(
            run_suite(sections, layers).select(
                lit(run_date).alias("run_date"),
                lit(suite).alias("suite"),
                "check_name",
                "issue_count",
                "statistics",
                status.alias("status"),
            )
        )
    _history_table(layers.warehouse).replace_partitions(union_all(results))


def with_regressions(warehouse: Warehouse) -> DataFrame:
    """Return all stored runs with each check's previous issue count and a ``regressed`` flag.

    Regressions are computed at read time, so they stay correct when an earlier date is rerun.
    """
    check_window = Window.partitionBy("suite", "check_name").orderBy("run_date")
    regressed = (col("status") == "ISSUE") & (
        col("issue_count") > col("previous_issue_count")
    )
    return (
        _history_table(warehouse)
        .read()
        .withColumn("previous_issue_count", lag("issue_count").over(check_window))
        .withColumn("regressed", coalesce(regressed, lit(False)))
    )


def _history_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quality_check_history", col("run_date"))
