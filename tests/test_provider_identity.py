import re

import pytest

from caretally.catalog import sql_statement
from caretally.investigations import queries
from tests.support import (
    assert_same_rows,
    collect_by_key,
    connect_duckdb,
    edit_distance,
    make_encounter,
    collect_rows,
    write_sources,
)


def make_provider_visits(*names_and_npis):
    return [
        make_encounter(f"X{index}", provider_name=name, provider_npi=npi)
        for index, (name, npi) in enumerate(names_and_npis)
    ]


@pytest.mark.parametrize("source", ["sample_dir", "awkward_dir", "empty_dir"])
def test_name_matches_equal_brute_force_results(spark, request, source):
    source = request.getfixturevalue(source)
    connection = connect_duckdb(source)
    known_providers = connection.execute(
        sql_statement("provider_npi_lookup")
    ).fetchall()
    known_providers = [
        row
        for row in known_providers
        if row[0] and re.fullmatch("[0-9]{10}", row[1] or "")
    ]

    def find_nearest(name):
        probe = name.upper()
        close_matches = [
            (distance, -frequency, candidate, npi)
            for candidate, npi, frequency in known_providers
            if abs(len(candidate) - len(probe)) <= 2
            and len(set(candidate.upper()) - set(probe)) <= 2
            and (distance := edit_distance(probe, candidate.upper())) <= 2
        ]
        distance, _, candidate, npi = min(close_matches, default=[None] * 4)
        return candidate, npi, distance

    null_npi_providers = connection.execute(
        sql_statement("null_npi_providers")
    ).fetchall()
    expected = [
        (name, count, *find_nearest(name))
        for name, count, *_ in null_npi_providers
        if name
    ]
    assert_same_rows(
        collect_rows(queries.provider_name_matches(spark, source)), expected
    )


def test_name_matches_rank_by_edit_distance_then_frequency(spark, tmp_path):
    # Simulate a free-text note pasted into the name field.
    note = " (covering for a colleague)" * 80
    raw = make_provider_visits(
        *[("ROE, ANN", "1000000001")] * 2,
        ("ROE, ANA", "1000000002"),
        (f"POE{note}!", "1000000003"),
        ("ROE, AN", None),
        ("roe, ana", None),
        ("ROE, ANN Q.", None),
        (f"ZOE{note}", None),
    )
    matches = queries.provider_name_matches(
        spark, write_sources(tmp_path, raw_encounters=raw)
    )
    assert collect_by_key(
        matches, "provider_name", "suggested_npi", "edit_distance"
    ) == {
        "ROE, AN": ("1000000001", 1),
        "roe, ana": ("1000000002", 0),
        "ROE, ANN Q.": (None, None),
        f"ZOE{note}": ("1000000003", 2),
    }


def test_identity_groups_link_transitively_and_ignore_near_matches(spark, tmp_path):
    raw = make_provider_visits(
        ("BEFORE RENAME", "1000000003"),
        ("AFTER RENAME", "1000000003"),
        ("AFTER RENAME ", "100 000 0002"),
        ("COLLEAGUE", "1000000002"),
        ("1000000002", "1000000009"),
        ("UNLINKED", "1000000002.0"),
        ("", "1000000001"),
    )
    groups = queries.provider_identity_groups(
        spark, write_sources(tmp_path, raw_encounters=raw)
    )
    assert collect_by_key(groups, *groups.columns) == {
        **dict.fromkeys(
            ["BEFORE RENAME", "AFTER RENAME", "COLLEAGUE"], ("1000000002", 3, 2)
        ),
        "1000000002": ("1000000009", 1, 1),
        "UNLINKED": (None, 1, 0),
    }
