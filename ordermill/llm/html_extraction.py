"""Extract the main text of web pages using per-host wrapper induction.

A host's pages are aligned into one wrapper, whose slots track how much their text varies across pages. Each page is
then aligned with its host's wrapper. The main text comes from the container with the most page-specific text,
excluding template literals, link lists and elements marked as boilerplate.

If a host's layouts exceed the wrapper size limit, they are split across multiple wrappers. These share host-level slot
statistics, and each page is aligned with the wrapper that covers its layout.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    inline,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from ordermill.llm.columns import sanitize_text
from ordermill.llm.html_tokens import BLOCK, BOILERPLATE_MARKER, OPEN, Block, tokens
from ordermill.llm.tasks import map_texts, add_library_to_worker_path
from ordermill.llm.wrappers import (
    SKETCH_SIZE,
    TEXT,
    Slot,
    Term,
    to_regex,
    collapse_repeats,
    from_json,
    generalise,
    iter_path_stats,
    to_json,
    with_path_stats,
)
from ordermill.operators.joins import lookup, salted_lookup
from ordermill.sources.scratch import materialize

_PAGE_LABEL = "#page"
_PATTERNS_SCHEMA = "host string, part int, shape string, wrapper string, layouts array<string>, split boolean"
_PATH_STATS_SCHEMA = "array<struct<path:string,n_texts:bigint,hashes:array<bigint>,repeated:boolean,n_copies:int>>"
# Each host's layouts are first aligned in this many buckets, so that no single task processes an entire host.
_NUM_BUCKETS = 64
# Start a new wrapper when adding a layout would exceed this size. An oversized layout gets its own wrapper.
_MAX_WRAPPER_TERMS = 4_000
# Alignment is recursive, so deeper elements are flattened during parsing: boilerplate is dropped, the rest is hoisted.
_MAX_TERM_DEPTH = 128
_PAGE_BATCH_SIZE = 500
# Each task merges pages by layout as it reads, and flushes once its buffered layout keys exceed this many characters.
_MAX_BUFFERED_SHAPE_CHARS = 1 << 20

_FLOW_TAGS = frozenset(
    [TEXT, *"p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre figure address".split()]
)
_GENERIC_CONTAINER_LABELS = frozenset(
    ["div", "section", "table", "tbody", "tr", "td", "center"]
)
# Text is treated as a template literal once it appears unchanged across this many distinct articles.
_LITERAL_ARTICLE_THRESHOLD = 2.5
# Score weights for text propagated to a parent container and for text in a list of records, respectively.
_OUTER_WEIGHT, _RECORD_WEIGHT = 0.6, 0.25
_TITLE_WEIGHT = 2.0
_LINK_DENSITY_THRESHOLD = 0.8


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per `host` with its `wrapper` as JSON. Use `wrappers.to_regex` to view a wrapper as a regex.

    Uses all pages that have a host; the result does not depend on their order or partitioning. A host whose layouts
    exceed the wrapper size limit gets multiple rows, and each wrapper's root label lists the layouts it covers.
    """

    def build_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = {}
        for batch in _split_batches(batches):
            by_layout = defaultdict(
                list, {layout: [pattern] for layout, pattern in buffered.items()}
            )
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                pattern, _ = _parse_page(page, _make_counting_slot)
                by_layout[host, to_regex(pattern, literals=False)].append(pattern)
            buffered = {
                layout: generalise(patterns) for layout, patterns in by_layout.items()
            }
            if (
                sum(len(host) + len(shape) for host, shape in buffered)
                > _MAX_BUFFERED_SHAPE_CHARS
            ):
                yield _build_layout_batch(buffered)
                buffered = {}
        if buffered:
            yield _build_layout_batch(buffered)

    add_library_to_worker_path(pages.sparkSession)
    host_pages = pages.select(
        _extract_host(), sanitize_text("html").alias("html")
    ).filter(col("host") != "")
    partials = _align_patterns_by_bucket(
        host_pages.mapInArrow(build_patterns, _PATTERNS_SCHEMA)
    )
    wrappers = materialize(
        _align_patterns_by_bucket(partials.withColumn("part", lit(0))).drop(
            "part", "shape"
        )
    )
    unsplit_df = wrappers.filter(~col("split")).select("host", "wrapper")
    split_df = wrappers.filter("split")
    return (
        unsplit_df
        if split_df.isEmpty()
        else unsplit_df.unionByName(_with_host_stats(split_df))
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each input row, with text blocks joined by single spaces.

    Null, empty or boilerplate-only HTML produces empty text. Pages with a null URL or no wrapper for their host are
    scored on their own markup alone. Ties go to the first candidate container. IDs are passed through unchanged, so
    they may be null or duplicated. Empty input produces no rows.

    Args:
        pages: DataFrame with `page_id`, `url` and `html` columns.
        wrappers: Precomputed output of `infer_wrappers`. Inferred from `pages` by default.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse = lru_cache(maxsize=128)(from_json)
        for batch in _split_batches(batches):
            rows = zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist())
            texts = pa.array(
                [
                    _extract_page_text(page, wrapper and parse(wrapper))
                    for page, wrapper in rows
                ],
                pa.string(),
            )
            yield batch.select(["page_id", "url"]).append_column("text", texts)

    add_library_to_worker_path(pages.sparkSession)
    wrappers = (
        infer_wrappers(pages)
        if wrappers is None
        else materialize(wrappers.select("host", "wrapper"))
    )
    host_pages = pages.select(
        "page_id", "url", _extract_host(), sanitize_text("html").alias("html")
    )
    host_pages, wrappers = _route_pages_to_wrappers(host_pages, wrappers)
    host_counts = materialize(host_pages.groupBy("host").count())
    joined = salted_lookup(
        host_pages, wrappers, "host", host_counts, struct("page_id", "url")
    )
    return joined.drop("host").mapInArrow(
        extract_batches,
        joined.select("page_id", "url", col("wrapper").alias("text")).schema,
    )


def _extract_host() -> Column:
    host_regex = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return lower(regexp_extract(sanitize_text("url"), host_regex, 1)).alias("host")


def _shape_bucket(shape: str) -> int:
    return zlib.crc32(shape.encode()) % _NUM_BUCKETS


def _layout_digest(shape: str) -> str:
    return hashlib.blake2b(shape.encode(), digest_size=12).hexdigest()


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAGE_BATCH_SIZE):
            yield batch.slice(start, _PAGE_BATCH_SIZE)


def _build_layout_batch(patterns: dict[tuple[str, str], Term]) -> pa.RecordBatch:
    return _build_pattern_batch(
        [
            (host, _shape_bucket(shape), shape, pattern, [_layout_digest(shape)], False)
            for (host, shape), pattern in patterns.items()
        ]
    )


def _build_pattern_batch(
    rows: list[tuple[str, int, str, Term, list[str], bool]],
) -> pa.RecordBatch:
    hosts, buckets, shapes, terms, layouts, split_flags = map(list, zip(*rows))
    columns = [
        hosts,
        pa.array(buckets, pa.int32()),
        shapes,
        [to_json(term) for term in terms],
        layouts,
        split_flags,
    ]
    return pa.record_batch(
        columns, names=["host", "part", "shape", "wrapper", "layouts", "split"]
    )


def _align_patterns_by_bucket(patterns: DataFrame) -> DataFrame:
    """Align the patterns in each (`host`, `part`) group in a single streaming pass, ordered by shape."""

    def merge_patterns(shape_rows: Iterable[tuple]) -> tuple[Term, set[str]]:
        pattern, layouts = None, set()
        for row in shape_rows:
            pattern = (
                generalise([pattern, from_json(row[3])])
                if pattern
                else from_json(row[3])
            )
            layouts.update(row[4])
        return pattern, layouts

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in _split_batches(batches)
            for row in zip(*batch.to_pydict().values())
        )
        for (host, bucket), bucket_rows in groupby(rows, key=lambda row: row[:2]):
            by_shape = (
                merge_patterns(shape_rows)
                for _, shape_rows in groupby(bucket_rows, key=lambda row: row[2])
            )
            for wrapper, layouts, is_split in _pack_into_wrappers(by_shape):
                yield _build_pattern_batch(
                    [
                        (
                            host,
                            bucket,
                            to_regex(wrapper, literals=False),
                            wrapper,
                            layouts,
                            is_split,
                        )
                    ]
                )

    sorted_df = patterns.repartition("host", "part").sortWithinPartitions(
        "host", "part", "shape", col("layouts")[0]
    )
    return sorted_df.mapInArrow(align_partition, _PATTERNS_SCHEMA)


def _pack_into_wrappers(
    patterns: Iterator[tuple[Term, set[str]]],
) -> Iterator[tuple[Term, list[str], bool]]:
    """Greedily merge patterns into size-limited wrappers, yielding `(wrapper, layouts, is_split)` for each."""
    (wrapper, wrapper_layouts), is_split = next(patterns), False
    for pattern, layouts in patterns:
        merged = generalise([wrapper, pattern])
        if sum(1 for _ in merged.walk()) <= _MAX_WRAPPER_TERMS:
            wrapper = merged
            wrapper_layouts |= layouts
        else:
            yield wrapper, sorted(wrapper_layouts), True
            wrapper = pattern
            wrapper_layouts = layouts
            is_split = True
    yield wrapper, sorted(wrapper_layouts), is_split


def _with_host_stats(wrappers: DataFrame) -> DataFrame:
    """Apply host-level slot and repetition statistics, so wrappers built from few pages still detect template text."""

    def extract_path_stats(wrapper_jsons: pa.Array) -> list[list[tuple]]:
        terms = map(from_json, wrapper_jsons.to_pylist())
        return [
            [
                (path, slot.n_texts, slot.hashes, *rest)
                for path, slot, *rest in iter_path_stats(term)
            ]
            for term in terms
        ]

    def apply_host_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                host, wrapper, layouts, totals = (value.as_py() for value in values)
                stats = {
                    row["path"]: (Slot(row["n_texts"], row["hashes"]), row["repeated"])
                    for row in totals or ()
                }
                term = with_path_stats(from_json(wrapper), stats)._replace(
                    label=" ".join([_PAGE_LABEL, *layouts])
                )
                yield pa.record_batch({"host": [host], "wrapper": [to_json(term)]})

    named_df = wrappers.withColumn("name", col("layouts")[0])
    stats_df = materialize(
        named_df.select(
            "host",
            "name",
            inline(map_texts(col("wrapper"), extract_path_stats, _PATH_STATS_SCHEMA)),
        )
    )
    merged_sketch = F.slice(
        sort_array(array_distinct(flatten(collect_list("hashes")))), 1, SKETCH_SIZE
    )
    is_repeated = bool_or("repeated") | (F.min("n_copies") < F.max("n_copies"))
    stats_by_path = stats_df.groupBy("host", "path").agg(
        F.sum("n_texts").alias("n_texts"),
        merged_sketch.alias("hashes"),
        is_repeated.alias("repeated"),
    )
    stats_by_wrapper = (
        lookup(stats_df.select("host", "name", "path"), stats_by_path, ["host", "path"])
        .groupBy("host", "name")
        .agg(
            collect_list(struct("path", "n_texts", "hashes", "repeated")).alias(
                "totals"
            )
        )
    )
    joined = lookup(named_df, stats_by_wrapper, ["host", "name"]).select(
        "host", "wrapper", "layouts", "totals"
    )
    return joined.mapInArrow(apply_host_stats, "host string, wrapper string")


def _route_pages_to_wrappers(
    pages: DataFrame, wrappers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return pages and wrappers with a wrapper ID appended to the `host` join key for hosts with multiple wrappers.

    Each page is routed to the wrapper that covers its layout, falling back to the one with the most layouts.
    """

    def hash_layouts(htmls: pa.Array) -> list[str]:
        return [
            _layout_digest(
                to_regex(_parse_page(page, _make_counting_slot)[0], literals=False)
            )
            for page in htmls.to_pylist()
        ]

    is_split = col("wrapper").startswith(f'["{_PAGE_LABEL} ')
    root_regex = rf'^\["{_PAGE_LABEL} ([^"]*)"'
    if wrappers.filter(is_split).isEmpty():
        return pages, wrappers
    split_df = materialize(
        wrappers.filter(is_split)
        .withColumn("layouts", split(regexp_extract("wrapper", root_regex, 1), " "))
        .withColumn(
            "wrapper", regexp_replace("wrapper", root_regex, f'["{_PAGE_LABEL}"')
        )
        .withColumn("name", concat_ws("/", "host", col("layouts")[0]))
    )
    layout_routes = split_df.select("host", explode("layouts").alias("layout"), "name")
    fallbacks = split_df.groupBy("host").agg(
        max_by("name", struct(size("layouts"), "name")).alias("widest")
    )
    host_counts = materialize(pages.groupBy("host").count())
    pages_with_fallback = salted_lookup(
        pages, fallbacks, "host", host_counts, struct("page_id", "url")
    )
    # Only parse a page for its layout if its host has multiple wrappers.
    layout = map_texts(
        when(col("widest").isNull(), "").otherwise(col("html")), hash_layouts, "string"
    )
    routed_pages = lookup(
        pages_with_fallback.withColumn("layout", layout),
        layout_routes,
        ["host", "layout"],
    )
    return (
        routed_pages.withColumn("host", coalesce("name", "widest", "host")).select(
            pages.columns
        ),
        wrappers.filter(~is_split).unionByName(
            split_df.select(col("name").alias("host"), "wrapper")
        ),
    )


def _make_counting_slot(_: int, block: Block) -> Slot:
    return Slot(1, [zlib.crc32(block.text.encode())])


def _parse_page(
    page: str, slot_factory: Callable[[int, Block], Slot]
) -> tuple[Term, list[Block]]:
    """Parse a page into a term tree and a list of text blocks."""
    blocks, label_stack, sibling_stack = [], [], [[]]
    for kind, value in tokens(page):
        if kind == OPEN:
            label_stack.append(value)
            sibling_stack.append([])
        elif kind == BLOCK:
            sibling_stack[-1].append(Term(TEXT, slot=slot_factory(len(blocks), value)))
            blocks.append(value)
        elif children := sibling_stack.pop():
            term = Term(
                _refine_label(label_stack.pop(), children), collapse_repeats(children)
            )
            sibling_stack[-1] += (
                [term]
                if len(label_stack) < _MAX_TERM_DEPTH
                else _flatten_deep_term(term)
            )
        else:
            label_stack.pop()
    return Term(_PAGE_LABEL, collapse_repeats(sibling_stack[0])), blocks


def _refine_label(label: str, children: list[Term]) -> str:
    """Disambiguate generic containers by their first child, and clear the boilerplate marker on article ancestors."""
    if label in _GENERIC_CONTAINER_LABELS:
        return f"{label} {children[0].label.replace(' ', ':')[:40]}"
    if label.endswith(f" {BOILERPLATE_MARKER}"):
        for term in Term(label, children).walk():
            if term.label != label and _is_article(term):
                return label.removesuffix(f" {BOILERPLATE_MARKER}")
    return label


def _flatten_deep_term(term: Term) -> list[Term]:
    """Flatten a deeply nested element. Articles leave an empty `main` so ancestors are not dropped as boilerplate."""
    if term.label.endswith(f" {BOILERPLATE_MARKER}"):
        return []
    if term.tag == "h1":
        return [term]
    return [*term.children, Term("main")] if _is_article(term) else list(term.children)


def _is_article(term: Term) -> bool:
    return term.tag == "main" or term.tag == "article" and _has_title(term)


def _extract_page_text(page: str, wrapper: Term | None) -> str:
    pattern, blocks = _parse_page(page, lambda index, _: Slot(blocks=[index]))
    content = _prune_to_page_content(
        generalise([wrapper, pattern]) if wrapper else pattern
    )
    if not content:
        return ""
    candidates = []
    _score_term(content, blocks, 1.0, candidates)
    best_score = max(score for score, _ in candidates)
    articles = [
        (score, term)
        for score, term in candidates
        if term.tag == "article" and (_has_title(term) or score > best_score / 2)
    ]
    if not best_score and not articles:
        return ""
    _, main_term = max(articles or candidates, key=lambda candidate: candidate[0])
    body_slot = max(
        (term.slot for term in main_term.walk() if term.slot),
        key=lambda slot: _novel_text_length(slot, blocks),
    )
    return " ".join(
        blocks[index].text
        for index in sorted(_iter_content_blocks(main_term, blocks, body_slot.novelty))
    )


def _prune_to_page_content(term: Term) -> Term | None:
    """Prune boilerplate and subtrees that only occur on other pages from an aligned term."""
    if term.slot:
        return term if term.slot.blocks else None
    if term.label.endswith(f" {BOILERPLATE_MARKER}"):
        return None
    children = [
        pruned for child in term.children if (pruned := _prune_to_page_content(child))
    ]
    return term._replace(children=children) if children else None


def _novel_text_length(slot: Slot, blocks: list[Block]) -> float:
    return slot.novelty * sum(
        len(blocks[index].text) - blocks[index].n_link_chars for index in slot.blocks
    )


def _score_term(
    term: Term, blocks: list[Block], weight: float, candidates: list[tuple[float, Term]]
) -> float:
    """Return a term's contribution to its parent's score, appending each scored container to `candidates`."""
    if term.tag in _FLOW_TAGS:
        return sum(
            _novel_text_length(node.slot, blocks) for node in term.walk() if node.slot
        )
    has_title = _has_title(term)
    # Repeated containers without a title are records (such as comments or teasers) or sections of their parent.
    weight *= _RECORD_WEIGHT if term.repeated and not has_title else 1.0
    text_score = sum(
        _score_term(child, blocks, weight, candidates) for child in term.children
    )
    candidates.append(
        (text_score * weight * (_TITLE_WEIGHT if has_title else 1.0), term)
    )
    return _OUTER_WEIGHT * text_score


def _has_title(term: Term) -> bool:
    sibling_groups = [
        term.children,
        *[child.children for child in term.children if len(child.children) <= 3],
    ]
    return any(child.tag == "h1" for siblings in sibling_groups for child in siblings)


def _iter_content_blocks(
    term: Term, blocks: list[Block], article_novelty: float
) -> Iterator[int]:
    """Yield the indices of a term's text blocks, skipping template literals and link lists."""
    for child in term.children:
        if not (slot := child.slot):
            yield from _iter_content_blocks(child, blocks, article_novelty)
        elif (
            slot.n_distinct != 1
            or slot.n_texts * article_novelty < _LITERAL_ARTICLE_THRESHOLD
        ):
            for index in slot.blocks:
                text, n_link_chars = blocks[index]
                if term.tag not in (
                    "li",
                    "div",
                ) or n_link_chars <= _LINK_DENSITY_THRESHOLD * len(text):
                    yield index
