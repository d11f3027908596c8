"""Small test corpora and helpers. All texts are synthetic."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba ce di fö gu ha jé ki lo mu na pe qui ro su ta vi wo xa zü".split()


def generate_text(seed, num_words):
    """Generate ``num_words`` random words. Texts from different seeds share no long passage."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "two words",
    "nul\0byte and\x1cseparators\x85too",
    "no\N{NO-BREAK SPACE}break \N{EM SPACE} spaces\N{IDEOGRAPHIC SPACE} \N{LINE SEPARATOR}\n",
    "  leading and   inner  \n\n\nand trailing  ",
    "it's  they'll 'S ' s don't 1234567 3.14 <|endoftext|>",
    "日本語のテキスト🙂👩‍👩‍👧 e\N{COMBINING ACUTE ACCENT} Привет مرحبا",
    "a" * 3000,
    "ab " * 700,
    generate_text("very long", 40_000),
]


def make_documents_df(spark, rows):
    """Create a multi-partition documents DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA).repartition(3)


def make_edge_case_rows():
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID and a null ID."""
    duplicate_row = (100, generate_text("twin", 80))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        (100, generate_text("other", 80)),
        (None, generate_text("none", 80)),
    ]


def with_conflicting_columns(df, *names):
    """Add the given columns and ``odd.name``, each holding its own name as a literal."""
    return df.withColumns({name: F.lit(name) for name in (*names, "odd.name")})


def assert_columns_preserved(df, *names):
    """Assert that the columns from ``with_conflicting_columns`` each appear once, unchanged."""
    names = (*names, "odd.name")
    actual = df.select(*(f"`{name}`" for name in names)).distinct().collect()
    assert list(map(tuple, actual)) == [names]


def read_table_rows(data_dir, table_name, *columns):
    """Read the given columns of an input table as tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
