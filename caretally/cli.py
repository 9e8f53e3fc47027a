"""Run a query or job, query the models with SQL, or list the data that can be cleaned up."""

import argparse
import inspect
import re
import typing
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from caretally.catalog import Query, queries
from caretally.cluster import scratch_scope, write_scratch_table
from caretally.domain import AS_OF
from caretally.models.layers import MODELS, Layers, publish_view
from caretally.quality.suites import audit_all
from caretally.reports.ordering import get_sort_order, sort_key
from caretally.session import create_session
from caretally.sources.schemas import SCHEMAS
from caretally.sources.warehouse import Warehouse

FORMATS = ("parquet", "orc", "csv", "json")


def sql(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    statement: str,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run Spark SQL with the sources, models and four check suites available as views."""
    layers = Layers(spark, source_dir, warehouse_dir)
    tokens = set(re.findall(r"\w+", statement.lower()))
    views = {name: layers[name] for name in [*SCHEMAS, *MODELS] if name in tokens}
    if any(token.startswith("quality_checks_") for token in tokens):
        views |= audit_all(layers, as_of)
    for name, df in views.items():
        publish_view(name, df)
    return spark.sql(statement)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="caretally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, query in (queries() | {"sql": sql}).items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_query_options(subparser, query)

    summary = (
        "List the data folders that no recent table version needs. Nothing is deleted."
    )
    unused_parser = subparsers.add_parser(
        "unused_folders", help=summary, description=summary
    )
    unused_parser.add_argument("--warehouse", required=True, metavar="DIR")
    unused_parser.add_argument("--keep-versions", type=int, default=2, metavar="N")
    unused_parser.set_defaults(handler=_list_unused_folders)

    summary = "List the Parquet folders that hold each table now, for readers other than Spark."
    current_parser = subparsers.add_parser(
        "current_folders", help=summary, description=summary
    )
    current_parser.add_argument("--warehouse", required=True, metavar="DIR")
    current_parser.set_defaults(handler=_list_current_folders)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up the scratch tables it wrote."""
    options = vars(build_parser().parse_args(argv))
    spark = create_session()
    with scratch_scope(spark):
        options.pop("handler")(spark, **options)


def _add_query_options(parser: argparse.ArgumentParser, query: Query) -> None:
    parameters = inspect.signature(query).parameters
    parser.add_argument(
        "--source",
        dest="source_dir",
        required=True,
        metavar="DIR",
        help="folder of the input tables, or catalog:DATABASE",
    )
    if "warehouse_dir" in parameters:
        parser.add_argument(
            "--warehouse",
            dest="warehouse_dir",
            metavar="DIR",
            help="folder of the stored tables",
        )
    for parameter in parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_option(parameter)
            )
    group = parser.add_argument_group("result")
    sort_kwargs = {
        "default": get_sort_order(query.__name__),
        "help": "default: %(default)s",
    }
    group.add_argument("--sort", nargs="*", metavar="COLUMN[:desc]", **sort_kwargs)
    group.add_argument(
        "--show", type=int, default=100, metavar="N", help="rows to print"
    )
    group.add_argument(
        "--output", metavar="DIR", help="new folder to write all rows to instead"
    )
    group.add_argument(
        "--format", dest="file_format", choices=FORMATS, default=FORMATS[0]
    )
    group.add_argument(
        "--fail-if", metavar="SQL", help="exit with 1 if any row meets this"
    )
    parser.set_defaults(handler=_run_query, query=query)


def _option(parameter: inspect.Parameter) -> dict:
    hint = parameter.annotation
    if hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(hint) is tuple:
        kwargs = {"type": typing.get_args(hint)[0], "nargs": "+"}
    else:
        kwargs = {
            "type": {date: date.fromisoformat, datetime: _instant}.get(hint, hint)
        }
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    # Only the CLI reads the system clock, so scheduled runs need no date arguments.
    now = datetime.now(timezone.utc).replace(microsecond=0)
    default = {"as_of": now.date(), "loaded_at": now}.get(
        parameter.name, parameter.default
    )
    return kwargs | {"default": default, "help": "default: %(default)s"}


def _instant(text: str) -> datetime:
    """Parse an ISO timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _run_query(
    spark: SparkSession,
    query: Query,
    sort: list[str],
    show: int,
    output: str | None,
    file_format: str,
    fail_if: str | None,
    **parameters: object,
) -> None:
    result_df = query(spark, **parameters)
    if fail_if:
        result_df = write_scratch_table(result_df)
    output_df = result_df.orderBy(*map(sort_key, sort)) if sort else result_df
    if output:
        output_df.write.save(output, file_format, header=True)
    else:
        output_df.show(show, truncate=False)
    if fail_if and (failure_count := result_df.filter(fail_if).count()):
        raise SystemExit(f"Rows for which {fail_if}: {failure_count}")


def _list_unused_folders(
    spark: SparkSession, warehouse: str, keep_versions: int
) -> None:
    for table in Warehouse(spark, warehouse).tables():
        for folder in table.unused_folders(keep_versions):
            print(folder)


def _list_current_folders(spark: SparkSession, warehouse: str) -> None:
    for table in Warehouse(spark, warehouse).tables():
        for folder in table.paths():
            print(folder)
