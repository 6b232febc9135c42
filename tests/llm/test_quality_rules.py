"""Test text measures against a pure-Python reference, and cascade ordering and short-circuiting."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwright.llm import measures, queries
from barwright.llm.quality_rules import (
    PROSE_RULES,
    TOO_SHORT,
    Profile,
    Rule,
    apply_cascade,
    filter_by_rules,
    order_rules,
    plan_cascade,
    profile_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    sort_by_id,
    get_physical_plan,
    prose,
    make_texts_df,
)

TEXT_FRAGMENTS = ["a ", "a ", "a ", "é ", "b", "\n", "\t#"]

# Synthetic low-quality texts, keyed by the rule that should reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 19),
    "repetitive": " ".join([prose(2, 20)] * 3),
    "symbol_heavy": prose(3).replace(" ", "# "),
    "short_words": " ".join(f"{a}{b}" for a in "abcdef" for b in "uvwxyz"),
    "long_words": prose(4).replace(" ", "ishnessically "),
    "few_letters": " ".join(str(1000 + 37 * k) for k in range(40)),
    "shouting": prose(5).upper(),
    "stuttering": " ".join(f"{word} {word}" for word in prose(6).split()),
    "repeated_lines": "".join(f"{word}\nread more\n" for word in prose(7).split()),
}


def reference_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        measures.n_words: len(words),
        measures.word_chars: sum(map(len, words)),
        measures.n_symbols: len(re.findall(r"[#*$%&|<>]", text)),
        measures.n_dup_lines: len(lines) - len(set(lines)),
        measures.n_stutters: sum(a == b for a, b in zip(words, words[1:])),
        measures.n_repeat_words: len(
            {
                k + offset
                for k, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
    }


def assert_measures_match_reference(texts):
    expected = [reference_measures(text) for text in texts]
    for measure in expected[0]:
        sliced = pa.array(["skipped", *texts])[1:]
        assert measure(sliced).tolist() == [
            row[measure] for row in expected
        ], measure.__name__


def test_measures_match_reference_on_edge_case_and_long_texts():
    long_text = f"{prose(0, 200_000)} {prose(1, 150_000)}\n{prose(0, 50)}"
    assert_measures_match_reference(
        [
            *(text or "" for text in EDGE_CASE_TEXTS),
            *LOW_QUALITY_TEXTS.values(),
            long_text,
        ]
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40), min_size=1))
def test_measures_do_not_leak_between_texts(fragment_lists):
    assert_measures_match_reference(
        ["".join(fragments) for fragments in fragment_lists]
    )


def test_letter_counts_support_unicode():
    texts = pa.array(["Éa ЖЖ e\u0301 1!"])
    assert (measures.n_capitals(texts)[0], measures.n_non_letters(texts)[0]) == (3, 2)


@pytest.mark.parametrize("rule", PROSE_RULES, ids=lambda rule: rule.name)
def test_rule_rejects_low_quality_text_and_accepts_prose(rule):
    texts = pa.array([LOW_QUALITY_TEXTS[rule.name], prose(8, 20), prose(9, 500, "ru")])
    assert rule.rejects(*(m(texts) for m in rule.measures)).tolist() == [
        True,
        False,
        False,
    ]


def test_orders_rules_by_marginal_rejections_per_marginal_cost():
    cheap, redundant, expensive, shared = (
        Rule(name, (measure,), bool)
        for name, measure in (
            ("cheap", min),
            ("twin", max),
            ("dear", sum),
            ("shared", sum),
        )
    )
    outcomes = {
        frozenset([cheap, redundant]): 50,
        frozenset([expensive]): 90,
        frozenset([shared]): 1,
    }
    profile = Profile({min: 1.0, max: 2.0, sum: 30.0}, outcomes)
    assert order_rules([shared, expensive, redundant, cheap], profile) == (
        cheap,
        expensive,
        shared,
        redundant,
    )


def test_sampled_profile_determines_rule_order(spark):
    docs = make_texts_df(
        spark, [LOW_QUALITY_TEXTS["shouting"]] * 300 + [prose(k) for k in range(100)]
    )
    profile = profile_rules(docs, sample_rows=100)
    assert 50 < sum(profile.outcomes.values()) < 150
    assert order_rules(PROSE_RULES, profile)[0].name == "shouting"


def test_cascade_short_circuits_on_rejection(spark):
    def count_words_or_raise(texts):
        counts = measures.n_words(texts)
        if counts.min() < 20:
            raise ValueError("a rejected text was measured again")
        return counts

    cascade = [
        TOO_SHORT,
        Rule("huge", (count_words_or_raise,), lambda n_words: n_words > 50),
    ]
    docs = make_texts_df(spark, ["short", prose(0, 30), prose(0, 60)])
    result = apply_cascade(docs.coalesce(1), cascade)
    assert [row.rejected_by for row in sort_by_id(result)] == [
        "too_short",
        None,
        "huge",
    ]
    assert get_physical_plan(result.filter("kept")).count("ArrowEvalPython") == 1


def test_rule_order_does_not_affect_kept_rows(spark):
    valid_texts = [prose(20), prose(20), prose(21, 3000)]
    docs = make_texts_df(
        spark, [*valid_texts, *EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()]
    )
    docs = docs.withColumns({"kept": F.lit("mine"), "passes": F.lit(None).cast("int")})
    for cascade in (plan_cascade(docs), PROSE_RULES[::-1]):
        assert to_multiset(filter_by_rules(docs, cascade)) == to_multiset(
            docs.filter("doc_id < 3")
        )
        valid_df = apply_cascade(docs, cascade).filter("kept")
        assert [row.doc_id for row in sort_by_id(valid_df)] == [0, 1, 2]


def test_handles_empty_input(spark):
    docs = make_texts_df(spark, [])
    assert (
        plan_cascade(docs) == PROSE_RULES and apply_cascade(docs, PROSE_RULES).isEmpty()
    )


def test_rule_results_match_reference_on_sample_corpus(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    result = queries.rule_verdicts(spark, sample_dir)
    rows = result.join(docs, "doc_id").join(labels, "doc_id").collect()
    for row in rows:
        expected = {
            measure.__name__: n for measure, n in reference_measures(row.text).items()
        }
        assert all(row[name] == n for name, n in expected.items() if name in row)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (row.quality == 1 and not row.base_failed)
