"""Sample texts and DataFrame helpers for the corpus tests. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er ing the and ou sh wh ed ly nd ea".split(),
    "de": "sch ung ein ber keit ä ü ge ch tz pf zu".split(),
    "ru": "ст ов ни ка ра по ль ть ск ий не жи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\v\f\r",
    "a",
    "two words",
    "12345 !!! ...",
    "  leading and trailing  \n",
    "no\u00a0break\u2003spaces\u0085here \u3000 and\x1cseparators\x00",
    "İ ß É ǅ mixed CASE 漢字かな 🙂👍🏽 e\u0301",
    "it's we'LL they've  'd \n 's",
    "<|endoftext|> #*$%&|<>",
    "same line\nsame line\n \n \nsame line \nsame line\r\nsame line",
    "x" * 5000,
    "la " * 50,
]


def prose(seed: int, words: int = 80, lang: str = "en") -> str:
    """Generate sentences of random words in one of three synthetic languages."""
    rng = random.Random(f"{lang}{seed}")
    parts = []
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        parts += [word, rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]]
    return "".join(parts).strip()


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of the texts with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def sort_by_id(df: DataFrame) -> list:
    """Collect the rows, sorted by the first column."""
    return df.orderBy(df.columns[0]).collect()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples, for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def reference_connected_components(
    items: Sequence[Hashable], has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Return the lowest index in each item's connected component, by brute-force flood fill."""
    roots: list[int | None] = [None] * len(items)
    for start in range(len(items)):
        stack = [start] if roots[start] is None else []
        while stack:
            node = stack.pop()
            roots[node] = start
            neighbors = [
                k for k, root in enumerate(roots) if root is None and has_edge(node, k)
            ]
            for k in neighbors:
                roots[k] = start
            stack += neighbors
    return roots


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
