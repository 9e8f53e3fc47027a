import csv
from pathlib import Path

import pytest

from caretally import cli
from caretally.catalog import queries
from tests.support import employee, make_encounter, write_sources


@pytest.fixture
def source(spark, tmp_path):
    visits = [
        make_encounter("X1", encounter_date="2023-05-05"),
        make_encounter("X2", wrvu="2.5"),
    ]
    return write_sources(
        tmp_path / "source", raw_employees=[employee("E1")], raw_encounters=visits
    )


def test_every_query_has_subcommand():
    parser = cli.build_parser()
    assert parser.format_help()
    for name, query in queries().items():
        assert parser.parse_args([name, "--source", "anywhere"]).query is query


def test_docs_list_every_query_with_docstring_summary():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in documentation


def test_passes_options_to_query_and_writes_output(source, tmp_path):
    output_dir = tmp_path / "report"
    command = ["volume_since", "--source", source, "--first-month", "2024-12-01"]
    cli.main([*command, "--output", str(output_dir), "--format", "csv"])
    (report_path,) = output_dir.glob("*.csv")
    assert list(csv.reader(report_path.read_text().splitlines())) == [
        ["encounter_month", "visit_type", "encounter_count", "total_wrvu"],
        ["2024-12-01", "FOLLOW-UP", "1", "2.5"],
    ]


def test_naive_loaded_at_defaults_to_utc(source, capsys):
    cli.main(["stg_employees", "--source", source, "--loaded-at", "2025-06-01T03:00"])
    assert "2025-06-01 03:00:00" in capsys.readouterr().out


def test_sort_orders_rows_and_fail_if_exits_on_match(source, capsys):
    command = [
        "stg_encounters",
        "--source",
        source,
        "--sort",
        "wrvu:desc",
        "encounter_id",
    ]
    cli.main([*command, "--fail-if", "wrvu > 100"])
    stdout = capsys.readouterr().out
    assert stdout.index("X2") < stdout.index("X1")
    with pytest.raises(SystemExit, match="wrvu > 2: 1"):
        cli.main([*command, "--fail-if", "wrvu > 2"])


def test_prints_report_in_default_sort_order(spark, tmp_path, capsys):
    names = ["RARE", *["USUAL"] * 3, *["MIDDLING"] * 2]
    visits = [
        make_encounter(f"X{n}", provider_name=name, provider_npi=None)
        for n, name in enumerate(names)
    ]
    cli.main(
        ["null_npi_pareto", "--source", write_sources(tmp_path, raw_encounters=visits)]
    )
    stdout = capsys.readouterr().out
    assert stdout.index("USUAL") < stdout.index("MIDDLING") < stdout.index("RARE")


def test_build_cleans_up_temp_tables_and_current_folders_lists_outputs(
    spark, source, tmp_path, capsys
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    warehouse = str(tmp_path / "warehouse")
    paths_before = set(checkpoint_dir.glob("caretally-*"))
    cli.main(["run_all_models", "--source", source, "--warehouse", warehouse])
    assert set(checkpoint_dir.glob("caretally-*")) == paths_before
    capsys.readouterr()
    cli.main(["current_folders", "--warehouse", warehouse])
    folders = capsys.readouterr().out.splitlines()
    assert [spark.read.parquet(folder).count() for folder in folders] == [0, 2, 0, 2]


def test_sql_command_can_query_models_and_quality_suites(source, capsys):
    statement = """
        SELECT concat('visits=', sum(completed_visits)) FROM MART_ENCOUNTER_VOLUME_TREND
        UNION ALL SELECT concat('checks=', count(*)) FROM quality_checks_employees
    """
    cli.main(["sql", "--source", source, "--statement", statement])
    stdout = capsys.readouterr().out
    assert "visits=2" in stdout and "checks=21" in stdout


def test_unused_folders_lists_expired_versions(source, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    for _ in range(2):
        cli.main(["int_encounter_volume", "--source", source, "--warehouse", warehouse])
    capsys.readouterr()
    cli.main(["unused_folders", "--warehouse", warehouse, "--keep-versions", "1"])
    (folder,) = capsys.readouterr().out.splitlines()
    assert folder.startswith(f"{warehouse}/int_encounter_volume/data/")
