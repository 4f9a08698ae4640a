"""Small synthetic corpora and DataFrame helpers for tests."""

from __future__ import annotations

from itertools import accumulate, product
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ne su té ra vo pü di ga ho ze wu bi fo".split()
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """
    block bucket class_id digest group host ids key kept lines n_words other part path possible row
    rule score spans start statistics text.length verdict
""".split()


def random_text(rng: Random, num_words: int) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with random tokens."""
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark, rows, **column_types):
    """Create a DataFrame with three partitions from tuples and Arrow column types."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)


def documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def pages_df(spark, rows):
    """Create a DataFrame from (page_id, url, html) tuples."""
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def edge_case_rows() -> list[tuple]:
    """Return rows with null and empty texts, a null ID, a duplicate, and a very long text and word."""
    normal_text = random_text(Random(1), 60)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, normal_text),
        (4, normal_text),
        (None, random_text(Random(2), 60)),
    ]
    return rows + [
        (5, random_text(Random(3), 150_000)),
        (6, "é" * 700_000),
        (-7, "\0 𝔘 ß"),
    ]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
