"""Tests for simple tree matching against a full dynamic programming table and on wide pages."""

import itertools
import random

from barwright.llm import alignment
from barwright.llm.alignment import SubtreeShape, TemplateSlot, match_trees


def make_random_tree(node_cls, rng, depth, label="body"):
    labels = rng.choices("abc", k=rng.randint(0, 6) if depth else 0)
    return node_cls(
        label,
        tuple(
            make_random_tree(node_cls, rng, depth - 1, child_label)
            for child_label in labels
        ),
    )


def reference_match(slot, shape):
    if slot.label != shape.label:
        return 0, {}
    i, j = len(slot.children), len(shape.children)
    scores = [[0] * (j + 1) for _ in range(i + 1)]
    for a, b in itertools.product(range(i), range(j)):
        match_score = (
            scores[a][b] + reference_match(slot.children[a], shape.children[b])[0]
        )
        scores[a + 1][b + 1] = max(scores[a][b + 1], scores[a + 1][b], match_score)
    pairs = {}
    while i and j:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs[shape.children[j]] = slot.children[i]
    return scores[-1][-1] + 1, pairs


def test_match_trees_agrees_with_reference_including_ties():
    rng = random.Random(0)
    for depth in [0, 1, 2, 3] * 500:
        slot = make_random_tree(TemplateSlot, rng, depth)
        shape = make_random_tree(SubtreeShape, rng, depth)
        assert match_trees(slot, shape, {}) == reference_match(slot, shape)


def test_siblings_with_different_labels_are_never_compared(monkeypatch):
    compared_slots = []

    def match_trees_spy(slot, shape, cache):
        compared_slots.append(slot)
        return match_trees(slot, shape, cache)

    monkeypatch.setattr(alignment, "match_trees", match_trees_spy)
    slot = TemplateSlot("body", [TemplateSlot(f"div.{k}") for k in range(0, 6000, 2)])
    shape = SubtreeShape(
        "body", tuple(SubtreeShape(f"div.{k}", ()) for k in range(0, 6000, 3))
    )
    size, pairs = match_trees(slot, shape, {})
    assert (size, len(pairs), len(compared_slots)) == (1001, 1000, 1000)
