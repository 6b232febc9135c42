"""Quality rules, run as a short-circuit cascade.

A sample tells what each rule costs and which texts it rejects. The rules then run in the order
of most rejections per second, and a text leaves the cascade at the first rule that rejects it.
The order decides only the cost and which rule is named, never whether a text is kept.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.buffers import to_flat_bytes, iter_row_slices
from barwright.llm.columns import filter_by_text, to_valid_utf8, with_text_results
from barwright.llm.measures import (
    Measure,
    n_capitals,
    n_dup_lines,
    n_non_letters,
    n_repeat_words,
    n_stutters,
    n_symbols,
    n_words,
    word_chars,
)

_MAX_RULES = 63


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text. `rejects` gets an array for each measure and returns a mask."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., np.ndarray]


TOO_SHORT = Rule("too_short", (n_words,), lambda words: words < 20)
REPETITIVE = Rule(
    "repetitive", (n_repeat_words, n_words), lambda n, words: 100 * n > 30 * words
)
PROSE_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbol_heavy", (n_symbols, n_words), lambda n, words: 10 * n > words),
    Rule("short_words", (word_chars, n_words), lambda chars, words: chars < 3 * words),
    Rule("long_words", (word_chars, n_words), lambda chars, words: chars > 12 * words),
    Rule("few_letters", (n_non_letters, word_chars), lambda n, chars: 2 * n > chars),
    Rule("shouting", (n_capitals, word_chars), lambda n, chars: 5 * n > 2 * chars),
    Rule("stuttering", (n_stutters, n_words), lambda n, words: 10 * n > 3 * words),
    Rule("repeated_lines", (n_dup_lines, n_words), lambda n, words: 5 * n > words),
)


@dataclass(frozen=True)
class Profile:
    """What a sample showed: CPU seconds per measure, and texts per set of rejecting rules."""

    seconds: Mapping[Measure, float]
    outcomes: Mapping[frozenset[Rule], int]


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    text: str = "text",
    sample_rows: int = 2000,
    seed: int = 0,
) -> Profile:
    """Run every rule on about `sample_rows` texts from all over `docs`, timing the measures."""
    if len(rules) > _MAX_RULES:
        raise ValueError(f"a cascade takes at most {_MAX_RULES} rules")
    measures = list(
        dict.fromkeys(measure for rule in rules for measure in rule.measures)
    )

    def try_rules(texts: pa.Array) -> pa.RecordBatch:
        values, seconds = {}, []
        for measure in measures:
            measure(pa.array(["warm up"]))
            started = time.thread_time()
            values[measure] = measure(texts).astype(np.int64)
            seconds.append((time.thread_time() - started) / len(texts))
        outcome = np.zeros(len(texts), np.int64)
        for bit, rule in enumerate(rules):
            outcome[rule.rejects(*(values[measure] for measure in rule.measures))] |= (
                1 << bit
            )
        shares = pa.repeat(pa.scalar(seconds, pa.list_(pa.float64())), len(texts))
        return pa.record_batch({"outcome": outcome, "seconds": shares})

    def try_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_row_slices(to_flat_bytes(batch[0])[1]):
                yield try_rules(batch[0][part])

    fraction = min(1.0, sample_rows / max(1, docs.count()))
    sample = (
        docs.select(text)
        .sample(fraction, seed)
        .select(to_valid_utf8(text).alias("text"))
    )
    tried = sample.mapInArrow(try_batches, "outcome long, seconds array<double>")
    spent = (F.sum(F.col("seconds")[k]) for k in range(len(measures)))
    seconds, outcomes = Counter(), {}
    for outcome, count, *times in (
        tried.groupBy("outcome").agg(F.count("*"), *spent).collect()
    ):
        outcomes[
            frozenset(rule for bit, rule in enumerate(rules) if outcome >> bit & 1)
        ] = count
        seconds.update(dict(zip(measures, times)))
    return Profile(seconds, outcomes)


def order_rules(rules: Sequence[Rule], profile: Profile) -> tuple[Rule, ...]:
    """Pick again and again the rule with the most rejections per second.

    Only texts that the earlier rules let through count, and only measures that they have not
    paid for. Among equals the cheaper rule goes first, then the one listed first.
    """
    ordered: list[Rule] = []

    def merit(rule: Rule) -> tuple[float, float]:
        unpaid = set(rule.measures).difference(
            *(earlier.measures for earlier in ordered)
        )
        cost = max(1e-9, sum(profile.seconds.get(measure, 0.0) for measure in unpaid))
        rejected = sum(
            count
            for outcome, count in profile.outcomes.items()
            if rule in outcome and outcome.isdisjoint(ordered)
        )
        return rejected / cost, -cost

    while waiting := [rule for rule in rules if rule not in ordered]:
        ordered.append(max(waiting, key=merit))
    return tuple(ordered)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, text: str = "text"
) -> tuple[Rule, ...]:
    """The rules in the order that is cheapest on a sample of `docs`; as given if it is empty."""
    return order_rules(rules, profile_rules(docs, rules, text))


def apply_cascade(
    docs: DataFrame,
    cascade: Sequence[Rule],
    report: Sequence[Measure] = (),
    text: str = "text",
) -> DataFrame:
    """Add `kept`, `rejected_by` (the first rule to reject, or null) and the `report` measures.

    Each row is judged alone on its whole text, without a shuffle, and null counts as empty.
    Reported measures are completed for the texts that left the cascade before it needed them.
    Columns that have the name of a result are replaced.
    """
    names = pa.array([*(rule.name for rule in cascade), None], pa.string())

    def judge(texts: pa.Array) -> list[np.ndarray | pa.Array]:
        measured = _MeasureCache(texts)
        exits = measured.run(cascade)
        reported = (
            measured.values(measure, np.arange(len(texts))) for measure in report
        )
        return [exits == len(cascade), names.take(exits), *reported]

    fields = [
        "kept boolean",
        "rejected_by string",
        *(f"{m.__name__} long" for m in report),
    ]
    return with_text_results(docs, text, judge, ", ".join(fields))


def filter_by_rules(
    docs: DataFrame, cascade: Sequence[Rule], text: str = "text"
) -> DataFrame:
    """The rows, unchanged, that no rule rejects. A null text is judged as an empty one."""
    return filter_by_text(
        docs, text, lambda texts: _MeasureCache(texts).run(cascade) == len(cascade)
    )


class _MeasureCache:
    """A batch of texts, each measured only when a rule asks and then only once."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self._known: dict[Measure, np.ma.MaskedArray] = {}

    def values(self, measure: Measure, rows: np.ndarray) -> np.ndarray:
        known = self._known.setdefault(
            measure, np.ma.masked_all(len(self._texts), np.int64)
        )
        missing = rows[known.mask[rows]]
        if len(missing):
            known[missing] = measure(self._texts.take(missing))
        return known.data[rows]

    def run(self, cascade: Sequence[Rule]) -> np.ndarray:
        """For each text, the number of rules that it passed before one rejected it."""
        passed = np.zeros(len(self._texts), np.int64)
        alive = np.arange(len(self._texts))
        for rule in cascade:
            alive = alive[
                ~rule.rejects(*(self.values(m, alive) for m in rule.measures))
            ]
            passed[alive] += 1
        return passed
