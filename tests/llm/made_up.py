"""Builders for corpus test data. All text is synthetic."""

import random
import re

import pyarrow as pa

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ka lo mi ne su ta ri po ve da xu fe gi ho ju be".split()
# Column names that the operators use themselves, plus one that requires quoting.
CLASHING_COLUMN_NAMES = "row document size count kept score rank target weight node leaks bucket copies n_words a.b".split()
# Edge-case values for a text column.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "naïve 😀 İstanbul\u00a0x\u2003y ß",
    "nul\x00byte",
    "x" * 70_000,
]


def make_text(num_words: int, seed: int) -> str:
    """Generate text with a few high-frequency words and many rare ones."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 3, 3, 4))))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def table(spark, rows: list[tuple], **column_types: pa.DataType):
    """Create a DataFrame with the given columns, followed by string columns with clashing names."""
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CLASHING_COLUMN_NAMES
        if name not in columns
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def documents(spark, rows: list[tuple]):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    return table(
        spark,
        [(*row, None) for row in rows],
        doc_id=pa.int64(),
        text=pa.string(),
        source=pa.string(),
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering the edge-case texts, a null ID, a duplicate row and an ID shared by two texts."""
    text_rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *text_rows,
        (None, "no id here"),
        (-7, "said twice"),
        (-7, "said twice"),
        (-8, "one text"),
        (-8, "another"),
    ]


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)
