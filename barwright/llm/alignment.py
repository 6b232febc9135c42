"""Alignment of DOM trees into a single template using simple tree matching.

Simple tree matching (Yang, "Identifying Syntactic Differences Between Two Programs", 1991) finds
the maximum top-down, order-preserving matching of two trees. Each page is matched against the
current template and unmatched nodes are inserted, as in the partial tree alignment of Zhai and Liu
(2005). Siblings with the same shape are collapsed into one repeated child, so long articles add
no matching cost.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

from barwright.llm.dom import Node

_END = attrgetter("end")
_SIZE = attrgetter("size")


@dataclass(eq=False)
class TemplateSlot:
    """A template node, with the number of pages that contain it and a page count for each text.

    `varying` measures the variable text in its paragraphs. `recurring` is the fraction of its own
    characters that belong to texts seen on more than one page.
    """

    label: str
    children: list[TemplateSlot] = field(default_factory=list)
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    varying: int = 0
    recurring: float = 0


@dataclass(eq=False, frozen=True)
class SubtreeShape:
    """The structure of a subtree: its label and the distinct shapes of its children."""

    label: str
    children: tuple[SubtreeShape, ...]


@dataclass
class _SlotMapping:
    slot: TemplateSlot
    children: dict[SubtreeShape, _SlotMapping]


class _MatchChain(NamedTuple):
    """Linked list of ordered child matches; the last pairs `slot` with the shape's child `end`."""

    end: int
    size: int
    slot: TemplateSlot | None = None
    before: _MatchChain | None = None


_MatchCandidates = list[tuple[TemplateSlot, list[int]]]


class Template:
    """The merged tree of all pages aligned so far, with a mapping from their nodes to slots."""

    def __init__(self) -> None:
        self.root = TemplateSlot("body")
        self.slots: dict[Node, TemplateSlot] = {}
        self._shapes: dict[tuple, SubtreeShape] = {}
        self._placements: dict[SubtreeShape, _SlotMapping] = {}

    def align(self, nodes: list[Node]) -> None:
        """Assign each node of a page to a slot. `nodes` must be in document order, root first."""
        shapes: dict[Node, SubtreeShape] = {}
        for node in reversed(nodes):
            key = node.label, tuple(dict.fromkeys(map(shapes.get, node.children)))
            shapes[node] = self._shapes.get(key) or self._shapes.setdefault(
                key, SubtreeShape(*key)
            )
        root_shape = shapes[nodes[0]]
        if root_shape not in self._placements:
            self._placements[root_shape] = _merge_shape(self.root, root_shape, {})
        mappings = {nodes[0]: self._placements[root_shape]}
        for node in nodes[1:]:
            mappings[node] = mappings[node.parent].children[shapes[node]]
        self.slots.update((node, mapping.slot) for node, mapping in mappings.items())


def compute_layout(nodes: list[Node]) -> tuple[str, dict[Node, int]]:
    """Return a page's structural signature and each node's position in that structure.

    Siblings with the same shape share a position. The root is at position 0. Every other position
    has one line in the signature, containing its parent's position and its label.
    """
    shape_ids: dict[tuple, int] = {}
    node_shapes: dict[Node, int] = {}
    for node in reversed(nodes):
        key = node.label, *dict.fromkeys(map(node_shapes.get, node.children))
        node_shapes[node] = shape_ids.setdefault(key, len(shape_ids))
    entries: dict[tuple[int, str, int], int] = {}
    positions = {nodes[0]: 0}
    for node in nodes[1:]:
        entry = positions[node.parent], node.label, node_shapes[node]
        positions[node] = entries.setdefault(entry, len(entries) + 1)
    return "\n".join(f"{parent} {label}" for parent, label, _ in entries), positions


def align_layouts(signatures: Iterable[str]) -> dict[str, list[TemplateSlot]]:
    """Align layouts into one template and return each layout's slots, indexed by position.

    The result does not depend on the input order.
    """
    template, slots_by_signature = Template(), {}
    for signature in sorted(set(signatures)):
        nodes = [Node("", template.root.label)]
        for parent, label in map(str.split, signature.splitlines()):
            nodes.append(node := Node("", label, nodes[int(parent)]))
            node.parent.children.append(node)
        template.align(nodes)
        slots_by_signature[signature] = [template.slots.pop(node) for node in nodes]
    return slots_by_signature


def match_trees(
    slot: TemplateSlot, shape: SubtreeShape, memo: dict
) -> tuple[int, dict[SubtreeShape, TemplateSlot]]:
    """Return the size of the maximum matching and its child pairs, caching both in `memo`.

    Ties are broken in favor of the matching that ends at the earliest slot.
    """
    if slot.label != shape.label:
        return 0, {}
    # Post-order traversal with an explicit stack, since pages can exceed the recursion limit.
    stack: list[tuple[TemplateSlot, SubtreeShape, _MatchCandidates | None]] = [
        (slot, shape, None)
    ]
    while stack:
        current_slot, current_shape, candidates = stack.pop()
        if candidates is not None:
            best_chain = chain = _find_best_match_chain(candidates, current_shape, memo)
            pairs = {}
            while chain.slot:
                pairs[current_shape.children[chain.end]] = chain.slot
                chain = chain.before
            memo[current_slot, current_shape] = best_chain.size + 1, pairs
        elif (current_slot, current_shape) not in memo:
            stack.append(
                (
                    current_slot,
                    current_shape,
                    candidates := _find_match_candidates(current_slot, current_shape),
                )
            )
            for child, indices in candidates:
                stack += [
                    (child, current_shape.children[index], None) for index in indices
                ]
    return memo[slot, shape]


def _find_match_candidates(slot: TemplateSlot, shape: SubtreeShape) -> _MatchCandidates:
    """Return each matchable child slot with the indices of the shape's children with its label.

    Only children with equal labels are compared. This keeps the cost linear rather than quadratic
    when generated class names make every sibling on every page unique.
    """
    indices_by_label = defaultdict(list)
    for index, child in enumerate(shape.children):
        indices_by_label[child.label].append(index)
    return [
        (child, indices_by_label[child.label])
        for child in slot.children
        if child.label in indices_by_label
    ]


def _find_best_match_chain(
    candidates: _MatchCandidates, shape: SubtreeShape, memo: dict
) -> _MatchChain:
    """Fill the dynamic programming table row by row, storing only cells where the score rises."""
    frontier = [_MatchChain(end=-1, size=0)]
    for child_slot, indices in candidates:
        extended_chains = []
        for index in indices:
            predecessor = frontier[bisect_left(frontier, index, key=_END) - 1]
            match_size, _ = match_trees(child_slot, shape.children[index], memo)
            extended_chains.append(
                _MatchChain(
                    index, predecessor.size + match_size, child_slot, predecessor
                )
            )
        for chain in extended_chains:
            if (
                chain.size
                > frontier[bisect_right(frontier, chain.end, key=_END) - 1].size
            ):
                start = bisect_left(frontier, chain.end, key=_END)
                frontier[
                    start : bisect_left(frontier, chain.size, start, key=_SIZE)
                ] = [chain]
    return frontier[-1]


def _merge_shape(slot: TemplateSlot, shape: SubtreeShape, memo: dict) -> _SlotMapping:
    """Merge a shape into the template at `slot`, inserting new slots for unmatched children."""
    root_mapping = _SlotMapping(slot, {})
    stack = [(root_mapping, shape)]
    while stack:
        mapping, shape = stack.pop()
        _, pairs = match_trees(mapping.slot, shape, memo)
        slots, position = mapping.slot.children, 0
        for child in shape.children:
            if child in pairs:
                position = slots.index(pairs[child], position)
            else:
                slots.insert(position, TemplateSlot(child.label))
            mapping.children[child] = _SlotMapping(slots[position], {})
            stack.append((mapping.children[child], child))
            position += 1
    return root_mapping
