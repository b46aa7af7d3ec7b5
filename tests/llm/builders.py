"""Builders for small test corpora. All text is synthetic."""

import random
import re
from functools import cache

from hypothesis import strategies
from pyspark.sql import functions as F

from holdfast.execution import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Operator output and intermediate column names that could collide with a caller's columns.
CONFLICTING_COLUMN_NAMES = """
    N_TOKENS ids score kept n key body page document row doc_key digest shingles features label
    size quality trusted verdict host copies position a.b
""".split()

_EDGE_CASE_FRAGMENTS = [
    *[
        "the",
        "The",
        "a",
        "n't",
        "'s",
        "'",
        "12",
        ".",
        ",",
        "...",
        ";",
        "#",
        "<|endoftext|>",
        "<s>",
    ],
    *[
        " ",
        " ",
        " ",
        "  ",
        " " * 17,
        "\n",
        "\n\n",
        "\r",
        "\t",
        "\x0b",
        "\x1c",
        "\0",
        "<0x41>",
    ],
    *["é", "É", "İ", "Σ", "ß", "語", "\x85", "\xa0", "\N{COMBINING ACUTE ACCENT}"],
    *[
        "\N{EM SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{LOWER ONE EIGHTH BLOCK}",
        "\N{UNICORN FACE}",
    ],
]
edge_case_texts = strategies.lists(
    strategies.lists(strategies.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=30).map(
        "".join
    ),
    min_size=1,
)


@cache
def _make_vocabulary(syllables):
    rng = random.Random(syllables)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(3000)
    ]


def prose(seed, words=80, syllables="th er on an re ing ed ly ou st"):
    """Generate seeded random text using a vocabulary built from ``syllables``."""
    rng = random.Random(seed)
    vocabulary = _make_vocabulary(syllables)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1], k=words)
    return (
        "".join(rng.choice(vocabulary) + sep for sep in separators).strip().capitalize()
    )


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


@cache
def odd_rows():
    """Return edge cases: nulls in each column, blank and very long text, duplicate IDs and rows."""
    duplicate_row = (7, prose("repeated"), "en", "web")
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\r\n\x0b\x0c", "en", "web"),
        (4, prose("long", 120_000), "en", "books"),
        (5, "x" * 20_000, "en", ""),
        (
            6,
            "Ünïcode\xa0語 \N{UNICORN FACE}\0 <|endoftext|>  don't\r\n 1,5 #",
            "de",
            "web",
        ),
        duplicate_row,
        duplicate_row,
        (7, prose("same id"), "en", "web"),
        (None, prose("no id"), None, None),
        (None, prose("repeated"), "en", "books"),
        (-8, "12 34 ...", "en", "web"),
        (None, None, None, None),
    ]


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    extra_columns = {name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns(extra_columns)
    )


def documents(spark, texts):
    """Create a :func:`table` from ``texts`` with sequential document IDs starting at 0."""
    return table(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def make_duplicate_documents(spark, num_copies, partitions):
    """Create a DataFrame of ``num_copies`` documents with identical ID and text."""
    columns = F.lit(7).alias("doc_id"), F.lit(prose("repeated")).alias("text")
    return spark.range(num_copies, numPartitions=partitions).select(*columns)


def to_sorted_tuples(rows):
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


def get_python_operators(df):
    """Return the names of the physical plan operators that execute Python."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"\w*(?:Python|Pandas|InArrow)\w*", plan)
