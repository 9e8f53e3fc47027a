"""Small test corpora. All texts, hosts and benchmark items in this directory are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support import make_dataframe

# Each synthetic language is defined by a set of syllables.
SYLLABLES = {
    "aa": "ka ki ku ta to mi mo na ra shi".split(),
    "bb": "sch ung ver ein keit ü ß ach pf tz".split(),
    "cc": "eau oi é è que ment ier aux ç ou".split(),
    "dd": "ción ñ ll rr ado os ez ja í ga".split(),
    "ee": "ска про вер ни жи да ко лю мы ть".split(),
    "ff": "th ing wh ly ble ed st nd ea sh".split(),
    "gg": "ää kk ssa lla yy ö nen tt uu vä".split(),
}

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "row digest document score kept length winner lot p pool site toxic node words".split()


def words(seed, count, language="aa"):
    """Generate ``count`` synthetic words deterministically from ``seed``."""
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def make_text(seed, count=60, language="aa"):
    """Generate synthetic text with ten words per sentence."""
    tokens = words(seed, count, language)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def apply_random_edits(text, seed, num_edits):
    """Apply ``num_edits`` random word substitutions, insertions or deletions."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        new_token = f"edit{rng.randrange(10**6)}"
        tokens[index : index + 1] = rng.choice(
            [[new_token], [new_token, tokens[index]], []]
        )
    return " ".join(tokens)


LONG_TEXT = make_text("long", 120_000)

# Null and duplicate IDs, duplicate rows, and texts that are null, empty, wordless or very long.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "?! … 😀"),
    (None, make_text("unnamed")),
    (None, None),
    (9005, make_text("repeated")),
    (9005, make_text("repeated")),
    (9006, make_text("first")),
    (9006, make_text("second")),
    (-(2**63), "語 é\x00'"),
    (9007, LONG_TEXT),
]


def with_conflicting_columns(df):
    """Add columns whose names collide with operator columns, plus one with a dotted name."""
    return df.select(
        "*", *[lit("theirs").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]]
    )


def documents(spark, rows, num_partitions=2):
    """Build a documents DataFrame from (doc_id, text) tuples."""
    df = make_dataframe(spark, "doc_id long, text string", rows)
    return with_conflicting_columns(df.coalesce(num_partitions))


def pages(spark, rows, num_partitions=2):
    """Build a pages DataFrame from (page_id, url, html) tuples."""
    df = make_dataframe(spark, "page_id long, url string, html string", rows)
    return with_conflicting_columns(df.coalesce(num_partitions))
