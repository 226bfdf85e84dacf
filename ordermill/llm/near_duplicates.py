"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch each distinct text as the k smallest values of a single hash function over its word shingles.
2. Build an inverted index on the sketch values. Two sketches with enough overlap must share one of their rarest values,
   so each text is assigned only to those posting lists (prefix filtering), which avoids the huge lists caused by
   boilerplate. Posting lists that start with the same text are processed together as one neighbourhood.
3. Within a neighbourhood, estimate the similarity of candidate pairs from the sketch of their union, then verify each
   link with the exact Jaccard similarity of the full sets. A task emits at most one link per text, never all pairs.
4. Split large neighbourhoods into blocks and replicate the hub, the most representative text, to each. This usually
   connects the whole neighbourhood. Texts still not linked to the hub are then compared with every block so that no
   link is missed, unless they have too many unique shingles to reach the similarity threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from ordermill.llm.columns import pack_columns, sanitize_text
from ordermill.llm.hashing import (
    concat_ranges,
    rolling_hashes,
    hash_shingles,
    hash_whitespace_tokens,
)
from ordermill.llm.tasks import map_texts, iter_text_slices
from ordermill.operators.components import aggregate_by_component
from ordermill.operators.frames import get_shuffle_partitions
from ordermill.operators.joins import lookup, salted_lookup
from ordermill.sources.scratch import materialize_with_cleanup, materialize


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        min_percent: Minimum Jaccard similarity, in percent, for two texts to be linked.
        shingle_words: Number of words per shingle. A shorter text is treated as a single shingle.
        sketch_size: Number of hash values (k) per sketch.
        miss_rate: False negative rate for a pair exactly at the threshold. The rate is lower for more similar pairs.
        block_texts: Approximate maximum number of texts per block. A task holds two blocks at a time.
        block_shingles: Approximate maximum number of shingles per block. Neither block limit affects the results.
    """

    min_percent: int = 85
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-6
    block_texts: int = 1_000
    block_shingles: int = 500_000

    @cached_property
    def min_estimate(self) -> float:
        """Binomial-tail cutoff on the estimate. A pair at the threshold falls below it with probability <= `miss_rate`."""
        k, p = self.sketch_size, self.min_percent / 100
        cdf = accumulate(
            math.comb(k, n_shared) * p**n_shared * (1 - p) ** (k - n_shared)
            for n_shared in range(k + 1)
        )
        return min(sum(probability <= self.miss_rate for probability in cdf) / k, p)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, so that the first k form its sketch."""
        word_hashes = hash_whitespace_tokens(texts)
        shingle_hashes = hash_shingles(word_hashes, self.shingle_words)
        word_counts = np.diff(word_hashes.bounds)
        return [
            _sorted_unique(
                rolling_hashes(word_hashes.of(i), n)
                if 0 < n < self.shingle_words
                else shingle_hashes.of(i)
            )
            for i, n in enumerate(word_counts)
        ]


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Texts are split on ASCII whitespace, and A to Z are lowercased. `component_id` is the smallest id in the connected
    component, and `kept` flags the document with that id. Null texts and texts without words are never linked. Links
    depend only on the text, so ids need not be unique, and duplicate rows get identical results. Null ids sort last.
    Empty input returns no rows.
    """
    return _assign_groups(docs, minhash).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` keeps, with all columns, deduplicated by id and text."""
    kept_keys = (
        _assign_groups(docs, minhash).filter("kept").select(_row_key(col("digest")))
    )
    keyed_docs = docs.select(_row_key(_digest()), pack_columns(docs).alias("row"))
    return (
        keyed_docs.join(kept_keys.hint("merge"), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _assign_groups(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    texts = materialize_with_cleanup(lambda: _group_distinct_texts(docs, minhash))
    joined = salted_lookup(
        docs.select("doc_id", _digest()),
        texts,
        "digest",
        texts["digest", "copies"],
        col("doc_id"),
    )
    component_id = when(col("n_shingles") > 0, col("first_id")).otherwise(col("doc_id"))
    is_kept = component_id.eqNullSafe(col("doc_id")).alias("kept")
    return joined.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept, "digest"
    )


def _group_distinct_texts(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return the `digest`, `n_shingles` and `copies` of each distinct text, with the `first_id` of its component."""
    texts = _sketch_distinct_texts(docs, minhash)
    members = _build_neighbourhoods(texts, minhash)
    candidates = _with_text(docs, texts.join(members, "node", "left_semi"))
    links = _verified_links(_build_hub_tiles(members), candidates, minhash)
    multi_block_members = members.filter(col("n_blocks") > 1)
    if not multi_block_members.isEmpty():
        labelled = _prune_by_similarity_bound(
            multi_block_members, candidates, minhash
        ).join(links, ["hood", "node"], "left")
        labelled = materialize(labelled.withColumn("label", coalesce("label", "node")))
        links = links.union(
            _verified_links(
                _build_unlinked_member_tiles(labelled, minhash), candidates, minhash
            )
        )

    edges = links.select("node", "label")
    components = aggregate_by_component(
        texts.select("node", "doc_id"), "node", edges, F.min("doc_id").alias("first_id")
    )
    return (
        texts.select("node", "digest", "n_shingles", "copies")
        .join(components, "node")
        .drop("node")
    )


def _digest() -> Column:
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32)).alias("digest")


def _row_key(digest: Column) -> Column:
    """Build a non-null join key from the text digest and id. Including the id avoids skew from heavily duplicated texts."""
    return concat(
        digest, coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    ).alias("key")


def _sketch_distinct_texts(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return one `node` per distinct text, with its `digest`, `copies`, smallest `doc_id`, `n_shingles` and `sketch`."""

    def compute_sketches(texts: pa.Array) -> list[tuple]:
        return [
            (len(hashes), hashes[: minhash.sketch_size])
            for hashes in minhash.shingle_sets(texts)
        ]

    summary = map_texts(
        sanitize_text(),
        compute_sketches,
        "struct<n_shingles:bigint,sketch:array<bigint>>",
    )
    return materialize(
        docs.select("doc_id", _digest(), summary.alias("summary"))
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("doc_id"),
            first("summary").alias("summary"),
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "copies",
            "doc_id",
            "summary.*",
        )
    )


def _build_neighbourhoods(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Assign nodes to neighbourhoods, returning one row per `hood` and `node` with the node's `n_shingles`.

    Each row also has its neighbourhood's `n_blocks`, `smallest` set size and `hub`, the member with the most common values.

    Prefix filtering is safe because a pair that passes the estimate shares at least `min_estimate` of each sketch. With
    values in one global order, the suffix from the first shared value thus covers at least that fraction of each sketch.
    """
    postings = texts.select("node", explode("sketch").alias("value"))
    posting_stats = postings.groupBy("value").agg(
        count("*").alias("length"), F.min("node").alias("hood")
    )
    shared_postings = (
        lookup(
            postings,
            materialize(posting_stats.filter(col("length") > 1)),
            "value",
            "inner",
        )
        .groupBy("node")
        .agg(sort_array(collect_list(struct("length", "value", "hood"))).alias("lists"))
        .join(texts.select("node", "n_shingles"), "node")
    )
    sketch_length = least("n_shingles", lit(minhash.sketch_size))
    prefix_length = (
        size("lists")
        - ceil(sketch_length * minhash.min_estimate - 1e-9).cast("int")
        + 1
    )
    members = materialize(
        shared_postings.filter(prefix_length > 0).select(
            explode(array_distinct(F.slice("lists.hood", 1, prefix_length))).alias(
                "hood"
            ),
            "node",
            "n_shingles",
            when(size("lists") == sketch_length, col("lists")[0].length)
            .otherwise(size("lists") / sketch_length)
            .alias("typicality"),
        )
    )
    neighbourhoods = members.groupBy("hood").agg(
        count("*").alias("n_members"),
        max_by("node", struct("typicality", -col("node"))).alias("hub"),
        F.min("n_shingles").alias("smallest"),
        _n_blocks(minhash).alias("n_blocks"),
    )
    return materialize(
        lookup(members, neighbourhoods.filter(col("n_members") > 1), "hood", "inner")
    )


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the `text` of each `node`. This is the only step of the search that shuffles the corpus."""
    node_keys = texts.select(_row_key(col("digest")), "node").hint("shuffle_hash")
    joined = docs.select(_row_key(_digest()), sanitize_text().alias("text")).join(
        node_keys, "key"
    )
    return materialize(joined.dropDuplicates(["key"]).select("node", "text"))


def _n_blocks(minhash: MinHashConfig) -> Column:
    return ceil(
        greatest(
            count("*") / minhash.block_texts,
            F.sum("n_shingles") / minhash.block_shingles,
        )
    )


def _block_id(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    block_ids = when(col("node") == col("hub"), _all_block_ids("n_blocks")).otherwise(
        array(_block_id("n_blocks"))
    )
    assignments = members.withColumn("block", explode(block_ids))
    return assignments.select(
        struct("hood", "hub", "block").alias("tile"), "node", col("node").alias("label")
    )


def _prune_by_similarity_bound(
    members: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Keep the members that could reach the threshold if a single other member had all their non-unique shingles.

    This runs in linear time. It prunes texts that share only boilerplate, as well as heavily edited copies.
    """
    hashes = map_texts(col("text"), minhash.shingle_sets, "array<bigint>")
    doc_frequencies = (
        texts.join(members, "node", "left_semi")
        .select("node", explode(hashes).alias("value"))
        .groupBy("value")
        .agg(F.min("node").alias("node"), count("*").alias("n_holders"))
    )
    unique_counts = (
        doc_frequencies.filter(col("n_holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("n_unique"))
    )
    with_counts = members.join(unique_counts, "node", "left").fillna(0, "n_unique")
    max_intersection = col("n_shingles") - col("n_unique")
    min_union = col("n_unique") + greatest(max_intersection, "smallest")
    return with_counts.filter(
        100 * max_intersection >= minhash.min_percent * min_union
    ).select(*members.columns)


def _build_unlinked_member_tiles(
    labelled: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Build tiles that pair each member whose `label` is not yet its hub with every other member."""
    is_unlinked = col("label") != col("hub")
    row_counts = (
        labelled.filter(is_unlinked)
        .groupBy("hood")
        .agg(_n_blocks(minhash).alias("n_rows"))
    )
    members = lookup(labelled, row_counts, "hood", "inner")
    left = members.filter(is_unlinked).withColumns(
        {"row": _block_id("n_rows"), "block": explode(_all_block_ids("n_blocks"))}
    )
    right = members.withColumns(
        {"row": explode(_all_block_ids("n_rows")), "block": _block_id("n_blocks")}
    )
    return left.unionByName(right).select(
        struct("hood", "hub", "row", "block").alias("tile"), "node", "label"
    )


def _verified_links(
    tiles: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return links, per `hood`, from each `node` to the `label` of its connected component within a `tile`.

    A component that contains the hub uses it as its label. Nodes that share an input label are already known to be
    connected, so only that label is linked further.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        key = tile["tile"][0].as_py()
        labels = tile["label"].to_numpy()
        sets = [
            hashes
            for batch in iter_text_slices(tile["text"].combine_chunks())
            for hashes in minhash.shingle_sets(batch)
        ]
        merged_labels = _merge_labels(_Tile(sets, minhash), labels, key["hub"])
        links = pa.table(
            {
                "hood": np.full(len(labels), key["hood"]),
                "node": labels,
                "label": merged_labels,
            }
        )
        return links.filter(labels != merged_labels)

    # Tiles are far more expensive to process than their byte size suggests, so Spark must not coalesce their partitions.
    partitioned = lookup(tiles, texts, "node", "inner").repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    return materialize(
        partitioned.groupBy("tile").applyInArrow(
            link_tile, "hood bigint, node bigint, label bigint"
        )
    )


def _merge_labels(tile: _Tile, labels: np.ndarray, hub: int) -> np.ndarray:
    """Label connected components one at a time, starting with the hub's. Each text is compared only with unvisited ones."""
    merged_labels = labels.copy()
    unvisited = np.ones(len(labels), bool)

    def visit(texts: np.ndarray, label: int) -> list[int]:
        connected = np.flatnonzero(np.isin(labels, labels[texts]))
        merged_labels[connected], unvisited[connected] = label, False
        return connected.tolist()

    for seed in np.argsort(labels != hub, kind="stable"):
        frontier = visit(seed, labels[seed]) if unvisited[seed] else []
        while frontier and unvisited.any():
            frontier += visit(
                tile.similar(frontier.pop(), np.flatnonzero(unvisited)), labels[seed]
            )
    return merged_labels


class _Tile:
    """Shingle sets for a bounded number of texts, with the hashes dictionary-encoded for use as array indices."""

    def __init__(self, shingle_sets: list[np.ndarray], minhash: MinHashConfig):
        self._minhash = minhash
        self._sizes = np.array([len(hashes) for hashes in shingle_sets])
        self._starts = np.cumsum(self._sizes) - self._sizes
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        self._values = encoded.indices.to_numpy()
        padding_id = len(encoded.dictionary)
        self._retained = np.minimum(self._sizes, minhash.sketch_size)
        self._sketches = np.full((len(shingle_sets), minhash.sketch_size), padding_id)
        valid_mask = np.arange(minhash.sketch_size) < self._retained[:, None]
        self._sketches[valid_mask] = self._values[
            concat_ranges(self._starts, self._retained)
        ]
        self._ranks = np.zeros(padding_id + 1, np.int32)

    def similar(self, text: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that pass both the MinHash estimate and the exact Jaccard check against `text`."""
        shingles = self._values[self._starts[text] :][: self._sizes[text]]
        self._ranks[shingles] = np.arange(1, len(shingles) + 1)
        shortlist = candidates[
            self._estimates(text, candidates) >= self._minhash.min_estimate
        ]
        sizes = self._sizes[shortlist]
        is_shared = (
            self._ranks[self._values[concat_ranges(self._starts[shortlist], sizes)]] > 0
        )
        self._ranks[shingles] = 0
        n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return shortlist[
            100 * n_shared
            >= self._minhash.min_percent * (len(shingles) + sizes - n_shared)
        ]

    def _estimates(self, text: int, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity as the fraction of each union's k smallest values that appear in both sketches."""
        k = self._minhash.sketch_size
        ranks = self._ranks[self._sketches[candidates]]
        is_shared = (ranks > 0) & (ranks <= k)
        overlap = np.cumsum(is_shared, axis=1)
        in_union_sketch = is_shared & (ranks + np.arange(1, k + 1) - overlap <= k)
        union_sizes = self._retained[text] + self._retained[candidates] - overlap[:, -1]
        return in_union_sketch.sum(axis=1) / np.minimum(union_sizes, k)


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes.view(np.int64))
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )
