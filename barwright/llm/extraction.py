"""Extract the main text of web pages using wrapper induction.

Pages from the same host are aligned into a template. Slots whose text is constant across pages
are site boilerplate, and the slot containing the most varying text is the article. Variation alone
cannot distinguish an article from ads or comments, and a single page has nothing to be compared
with, so elements flagged as boilerplate by their markup are also excluded.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.llm.alignment import TemplateSlot, align_layouts, compute_layout
from barwright.llm.columns import limit_arrow_batches, to_valid_utf8
from barwright.llm.crowds import split_skewed_keys
from barwright.llm.dom import PROSE_TAGS, TEXT_TAG, Node, parse_page
from barwright.llm.site_counts import (
    CHAR_WEIGHT_SCALE,
    CONSTANT_SHARE,
    OUTLINE_SCHEMA,
    PAGE_KEY,
    compute_site_counts,
)
from barwright.operators.partitioning import repartition_by_keys
from barwright.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_RESULT_SCHEMA = "text string, n_chars long, aligned_pages long"


def extract_main_text(
    pages: DataFrame,
    group_pages: int = 64,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the key, URL, article `text`, `n_chars` and `aligned_pages` for each input row.

    The text has one line per block, with character references decoded and whitespace collapsed.
    Pages are aligned in full regardless of nesting depth, and each host has one wrapper induced
    from all of its pages.

    `group_pages` does not affect the result. A host with at most that many rows is processed in one
    task. A larger host is distributed across all tasks, parsed twice and has its counts aggregated
    by Spark; only its distinct layouts are sent to a single task. Hash partitioning cannot spread
    duplicates of the same row, so they are deduplicated first if they would overflow a group.

    `aligned_pages` is the number of distinct pages used to induce the wrapper. Duplicate pages and
    rows count once, but each still gets an output row. Pages without a host are processed
    independently. Null or empty HTML yields empty text. Ties between slots go to the first one.
    Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(to_valid_utf8(url), _HOST_PATTERN, 1))
    df = pages.select(key, url, to_valid_utf8(html), host).toDF(
        "id", "url", "html", "host"
    )
    df, skewed_df = split_skewed_keys(df, F.xxhash64("id", "url"), group_pages)
    if skewed_df is None:
        extracted_df = _extract_by_host(df, group_pages)
    else:
        dedup_key = F.struct("id", "url", F.sha2("html", 256).alias("digest"))
        duplicates_df = skewed_df.withColumn("repeat_of", dedup_key)
        deduped_df = df.unionByName(duplicates_df.distinct(), allowMissingColumns=True)
        results_df = materialize(_extract_by_host(deduped_df, group_pages))
        expanded_df = duplicates_df.select("repeat_of").join(results_df, "repeat_of")
        extracted_df = (
            results_df.where("repeat_of IS NULL")
            .unionByName(expanded_df)
            .drop("repeat_of")
        )
    return extracted_df.toDF(key, url, *extracted_df.columns[2:])


def _extract_by_host(df: DataFrame, group_pages: int) -> DataFrame:
    """Extract text per host, replacing `html` and `host` with the result columns."""
    num_groups = F.ceil(F.count("*") / group_pages).alias("groups")
    hosts_df = df.groupBy("host").agg(num_groups)
    large_hosts_df = materialize(hosts_df.where("groups > 1").hint("rebalance"))
    df = df.join(large_hosts_df, "host", "left")
    passthrough_schema = df.drop("html", "host", "groups").schema
    output_schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    is_large_host = F.col("groups").isNotNull() & (F.col("host") != "")
    # Only pages without a host span multiple groups, and those are processed independently.
    group = F.pmod(F.xxhash64("id", "url", "html"), F.coalesce("groups", F.lit(1)))
    small_hosts_df = df.where(~is_large_host).withColumn("group", group).drop("groups")
    host_groups = repartition_by_keys(small_hosts_df, "host", "group").groupBy(
        "host", "group"
    )
    extracted_df = host_groups.applyInArrow(_extract_group, output_schema)
    if large_hosts_df.where(is_large_host).isEmpty():
        return extracted_df
    return extracted_df.unionByName(
        _extract_large_hosts(df.where(is_large_host).drop("groups"), output_schema)
    )


def _extract_large_hosts(df: DataFrame, output_schema: StructType) -> DataFrame:
    """Build page outlines within each partition, then extract text using host-level counts."""
    limit_arrow_batches(df.sparkSession)
    outline_schema = to_arrow_schema(StructType.fromDDL(OUTLINE_SCHEMA))
    result_schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))
    input_cols = ["html", "size", "slots", "repeats"]

    def build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outlines = [
                page | _build_outline(page["html"]) for page in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(outlines, outline_schema)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _extract_with_site_counts(**page)
                for page in batch.select(input_cols).to_pylist()
            ]
            result_batch = pa.RecordBatch.from_pylist(results, result_schema)
            columns = [*batch.drop_columns(input_cols).columns, *result_batch.columns]
            yield pa.record_batch(columns, names=output_schema.names)

    key_cols = {"salt": F.xxhash64("id", "url"), "digest": F.unhex(F.sha2("html", 256))}
    df = df.withColumns(key_cols)
    counts_df = compute_site_counts(
        df.select(*PAGE_KEY, "html").mapInArrow(build_outlines, OUTLINE_SCHEMA)
    )
    # Force a sort-merge join: the counts compress so well that file size understates broadcast size.
    joined_df = df.join(counts_df.hint("merge"), PAGE_KEY, "left")
    return joined_df.drop(*PAGE_KEY).mapInArrow(extract_batches, output_schema)


class SiteWrapper:
    """A template induced by aligning pages from one site, used to extract each page's article."""

    def __init__(self, pages: Sequence[str]) -> None:
        self._pages = {
            html: _parse_nodes(html) for html in sorted(set(pages), key=_digest)
        }
        layouts = [compute_layout(nodes) for nodes in self._pages.values()]
        aligned = align_layouts(signature for signature, _ in layouts)
        slots: dict[Node, TemplateSlot] = {}
        for signature, positions in layouts:
            slots.update(
                zip(positions, map(aligned[signature].__getitem__, positions.values()))
            )
        self._reader = _ArticleExtractor(slots)
        distinct_pages: dict[str, list[Node]] = {}
        for nodes in self._pages.values():
            distinct_pages.setdefault(_non_boilerplate_text(nodes), nodes)
        self.size = len(distinct_pages)
        for nodes in distinct_pages.values():
            for slot in {slots[node] for node in nodes}:
                slot.pages += 1
            for slot, text in {(slots[node], node.text) for node in nodes if node.text}:
                slot.texts[text] += 1
        for nodes in distinct_pages.values():
            max_chars: dict[TemplateSlot, int] = {}
            for container, chars in self._reader.box_chars(
                nodes, varying_only=True
            ).items():
                max_chars[slots[container]] = max(
                    chars, max_chars.get(slots[container], 0)
                )
            for slot, chars in max_chars.items():
                slot.varying += chars
        for slot in set(slots.values()):
            slot.recurring = _recurring_share(slot)

    def main_text(self, html: str) -> str:
        """Return the article text for `html`, which must be one of the aligned pages."""
        return self._reader.main_text(self._pages[html])


class _ArticleExtractor:
    """Extracts articles using the statistics of each node's template slot."""

    def __init__(self, slots: dict[Node, TemplateSlot]) -> None:
        self._slots = slots

    def main_text(self, nodes: list[Node]) -> str:
        container = self._article_box(nodes)
        leaves = self._stretch(nodes, container)
        if not self._versions_of_one_article(leaves):
            pages = self._slots[container].pages
            leaves = [leaf for leaf in leaves if not self._is_template(leaf, pages)]
        return "\n".join(leaf.text for leaf in leaves)

    def _varying_chars(self, leaf: Node) -> int:
        """Return a leaf's scaled non-link length divided by its frequency, or 0 if it is constant."""
        slot = self._slots[leaf]
        frequency = max(1, slot.texts[leaf.text])
        is_constant = frequency > 1 and frequency >= CONSTANT_SHARE * slot.pages
        return (
            0
            if is_constant
            else max(1, _count_non_link_chars(leaf) * CHAR_WEIGHT_SCALE // frequency)
        )

    def box_chars(self, nodes: list[Node], varying_only: bool) -> Counter[Node]:
        """Count the characters in the paragraphs directly inside each container."""
        chars: Counter[Node] = Counter()
        for leaf, container in _iter_leaves_with_containers(nodes):
            chars[container] += (
                self._varying_chars(leaf) if varying_only else leaf.chars
            )
        return chars

    def _article_box(self, nodes: list[Node]) -> Node:
        """Return the container whose slot varies most, or the one with most text if none varies."""
        candidates = [
            node for node in nodes if node.tag != TEXT_TAG and not node.furniture
        ]
        main_elements = [
            container for container in candidates if container.tag == "main"
        ]
        in_main = [
            node
            for main in main_elements[:1]
            for node in main.walk()
            if not node.furniture
        ]
        candidates = (
            [container for container in candidates if container.in_article]
            or in_main
            or candidates
        )
        max_varying = max(self._slots[container].varying for container in candidates)
        candidates = [
            container
            for container in candidates
            if self._slots[container].varying == max_varying
        ]
        if len(candidates) > 1:
            candidates.sort(
                key=self.box_chars(nodes, varying_only=max_varying > 0).__getitem__,
                reverse=True,
            )
        container = candidates[0]
        while container.in_article and container.tag != "article":
            container = container.parent
        return container

    def _stretch(self, nodes: list[Node], container: Node) -> list[Node]:
        """Return the leaves from the headline through the container and its same-label siblings."""
        is_section = (
            container.parent
            and container.tag != "article"
            and container.label not in ("div", "td")
        )
        sections = (
            [n for n in container.parent.children if n.label == container.label]
            if is_section
            else [container]
        )
        *_, last = sections[-1].walk()
        start, stop = nodes.index(sections[0]), nodes.index(last) + 1
        headline = None
        if not any(node.tag == "h1" for node in nodes[start:stop]):
            headline = next(filter(self._is_headline, reversed(nodes[:start])), None)
            start = nodes.index(headline) if headline else start
        return [
            n
            for n in nodes[start:stop]
            if n.text and (n is headline or not n.furniture)
        ]

    def _is_headline(self, node: Node) -> bool:
        """Check whether a leaf is h1 text that varies across pages.

        Inside boilerplate, such as a page header, the slot must also appear on multiple pages so
        that the variation was actually observed.
        """
        if not node.text or node.parent.tag != "h1" or not self._varying_chars(node):
            return False
        return not node.furniture or self._slots[node].pages > 1

    def _versions_of_one_article(self, leaves: list[Node]) -> bool:
        """Check whether the body recurs across pages, so constant text does not imply boilerplate."""
        chars: Counter[TemplateSlot] = Counter()
        for leaf in leaves:
            chars[self._slots[leaf]] += (
                self._varying_chars(leaf) / CHAR_WEIGHT_SCALE + leaf.chars * 1e-9
            )
        return not chars or max(chars, key=chars.get).recurring >= 0.5

    def _is_template(self, leaf: Node, pages: int) -> bool:
        """Check whether a leaf is template text.

        Plain prose must be constant across the site. Other slots may rotate between recurring texts.
        """
        slot = self._slots[leaf]
        if leaf.parent.label in PROSE_TAGS or leaf.parent.tag in ("td", "th", "h1"):
            return slot.texts[leaf.text] >= max(3, CONSTANT_SHARE * pages)
        return 2 * slot.pages >= pages and slot.recurring >= CONSTANT_SHARE


def _parse_nodes(html: str) -> list[Node]:
    return list(parse_page(html).walk())


def _digest(text: str) -> bytes:
    return hashlib.sha256(text.encode(errors="surrogatepass")).digest()


def _non_boilerplate_text(nodes: list[Node]) -> str:
    """Return a page's non-boilerplate text, which is used to deduplicate pages."""
    return "\n".join(node.text for node in nodes if node.text and not node.furniture)


def _count_non_link_chars(leaf: Node) -> int:
    """Count a leaf's characters outside links, with a minimum of 1."""
    return max(1, leaf.chars - leaf.link_chars)


def _recurring_share(slot: TemplateSlot) -> float:
    """Return the fraction of a slot's characters that belong to texts found on multiple pages."""
    recurring_chars = sum(
        len(text) * count for text, count in slot.texts.items() if count > 1
    )
    return recurring_chars and recurring_chars / sum(
        len(text) * count for text, count in slot.texts.items()
    )


def _iter_leaves_with_containers(nodes: list[Node]) -> Iterator[tuple[Node, Node]]:
    """Yield each non-boilerplate leaf with its nearest non-paragraph ancestor."""
    containers = {nodes[0]: nodes[0]}
    for node in nodes:
        if node.furniture:
            continue
        if node.text:
            yield node, containers[node]
        label_counts = (
            Counter(child.label for child in node.children)
            if len(node.children) > 1
            else {}
        )
        for child in node.children:
            is_repeated_item = (
                len(child.children) == 1 and label_counts.get(child.label, 1) > 1
            )
            is_line = is_repeated_item and child.children[0].text
            is_paragraph = child.text or child.tag in PROSE_TAGS or is_line
            containers[child] = containers[node] if is_paragraph else child


def _build_outline(html: str) -> dict:
    """Compute the `OUTLINE_SCHEMA` fields that are derived from a page's HTML."""
    nodes = _parse_nodes(html)
    signature, positions = compute_layout(nodes)
    node_ids = {node: node_id for node_id, node in enumerate(nodes)}
    containers = {
        leaf: (node_ids[container], positions[container])
        for leaf, container in _iter_leaves_with_containers(nodes)
    }
    leaves = []
    for node_id, node in enumerate(nodes):
        if node.text:
            text_hash = int.from_bytes(_digest(node.text)[:8], signed=True)
            container = containers.get(node, (None, None))
            leaves.append(
                (
                    node_id,
                    positions[node],
                    text_hash,
                    node.chars,
                    _count_non_link_chars(node),
                    *container,
                )
            )
    return {
        "content": _digest(_non_boilerplate_text(nodes))[:16],
        "signature": signature,
        "leaves": leaves,
    }


def _extract_with_site_counts(html: str, size: int, slots: str, repeats: str) -> dict:
    """Extract a page's result fields using its row from `compute_site_counts`."""
    nodes = _parse_nodes(html)
    _, positions = compute_layout(nodes)
    slots_by_id: dict[int, TemplateSlot] = {}
    slots_by_position = []
    for _, slot_id, pages, varying, recurring, chars in json.loads(slots):
        slot = TemplateSlot(
            "", pages=pages, varying=varying, recurring=recurring and recurring / chars
        )
        slots_by_position.append(slots_by_id.setdefault(slot_id, slot))
    slots_by_node = {
        node: slots_by_position[position] for node, position in positions.items()
    }
    for leaf_id, count in json.loads(repeats):
        slots_by_node[nodes[leaf_id]].texts[nodes[leaf_id].text] = count
    return _build_result(_ArticleExtractor(slots_by_node).main_text(nodes), size)


def _build_result(text: str, aligned_pages: int) -> dict:
    return {"text": text, "n_chars": len(text), "aligned_pages": aligned_pages}


def _extract_group(group: pa.Table) -> pa.Table:
    pages = group["html"].to_pylist()
    host_wrapper = SiteWrapper(pages) if group["host"][0].as_py() else None
    results = {}
    for html in set(pages):
        wrapper = host_wrapper or SiteWrapper([html])
        results[html] = _build_result(wrapper.main_text(html), wrapper.size)
    extracted = pa.Table.from_pylist([results[html] for html in pages])
    passthrough = group.drop_columns(["html", "host", "group"])
    return pa.table(
        [*passthrough.columns, *extracted.columns],
        [*passthrough.column_names, *extracted.column_names],
    )
