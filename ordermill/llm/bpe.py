"""BPE encoding and decoding using broadcast lookup tables of distinct words and tokens.

Spark splits the texts into words and counts them. Each distinct word is encoded once, and its token IDs are joined back
to every occurrence. Because the vocabulary grows with the corpus, the broadcast lookup table is capped at a fixed
number of the most frequent words. The remaining rare words are encoded within each partition, once per batch, which
is much cheaper than a shuffle join over all texts. Only word counts are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    split,
    when,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ordermill.llm.columns import sanitize_text
from ordermill.llm.tasks import map_texts, add_library_to_worker_path
from ordermill.operators.frames import column
from ordermill.sources.scratch import materialize

# Words have at most `_MAX_LOOKUP_WORD_LENGTH` bytes and at most that many IDs, so a lookup row is under 300 bytes.
MAX_LOOKUP_WORDS = 500_000
_MAX_LOOKUP_WORD_LENGTH = 40
_COUNT_LEVELS = 10_000
_MAX_DEFINITION_BYTES = 64 << 20
# Sending a row to Python costs far more than a lookup, so each row holds a chunk of this many elements. At twelve,
# the generated method becomes too large for the JVM to compile.
_CHUNK_SIZE = 8
_BLOCK_BYTES = 4 << 20
_WORDS_PER_CALL = 250
# A single-token separator that rarely occurs in real text.
_SEPARATOR = " \x01 "
# Placeholder in a chunk's token IDs for a word that is missing from the lookup table.
_RARE_WORD_ID = -1


def encode(
    docs: DataFrame,
    tokenizer_file: str | Path,
    keep_cols: Sequence[str] = ("doc_id",),
    table_words: int = MAX_LOOKUP_WORDS,
) -> DataFrame:
    """Encode text as token `ids` without adding special tokens, returning one row per input row.

    Truncation and padding are disabled. Null, empty or blank text yields no tokens. Empty input yields no rows.

    Args:
        docs: DataFrame with a `text` column.
        tokenizer_file: JSON file for a tokenizer that drops whitespace and uses end-of-word markers.
        keep_cols: Small columns to pass through, which may contain nulls or duplicates. All others are dropped.
        table_words: Maximum number of words in the broadcast lookup table. Does not affect the output.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        _read_definition(tokenizer_file)
    )
    # Less common whitespace stays inside the words and is dropped by the tokenizer.
    words = split(replace(sanitize_text(), lit("\n"), lit(" ")), " ")
    lookup_df = _build_word_lookup(
        docs.select(explode(words).alias("word")), definition, table_words
    )

    def merge_encoded_chunks(
        batch: pa.RecordBatch, doc_offsets: np.ndarray
    ) -> list[pa.Array]:
        rare_strings = batch["rare"].filter(pc.not_equal(batch["rare"], ""))
        rare_words = pc.split_pattern(rare_strings, " ").flatten().dictionary_encode()
        rare_word_ids = _encode_words(rare_words.dictionary, definition.value).take(
            rare_words.indices
        )
        id_lists = _merge_lists(batch["ids"], doc_offsets)
        lookup_ids = id_lists.flatten().to_numpy()
        token_counts = np.ones(len(lookup_ids), np.int64)
        token_counts[lookup_ids == _RARE_WORD_ID] = rare_word_ids.value_lengths()
        ids = np.repeat(lookup_ids, token_counts)
        ids[ids == _RARE_WORD_ID] = rare_word_ids.flatten()
        return [
            pa.ListArray.from_arrays(
                np.append(0, np.cumsum(token_counts))[id_lists.offsets], ids
            )
        ]

    chunks_df, lookup_pairs = _chunk_and_join(docs, keep_cols, words, lookup_df)
    rare_words = [when(ids.isNull() & (word != ""), word) for word, ids in lookup_pairs]
    placeholders = [
        array_repeat(lit(_RARE_WORD_ID), word.isNotNull().cast("int"))
        for word in rare_words
    ]
    chunk_cols = {
        "ids": concat(
            *[
                coalesce(ids, placeholder)
                for (_, ids), placeholder in zip(lookup_pairs, placeholders)
            ]
        ),
        "rare": concat_ws(" ", *rare_words),
    }
    return _regroup_by_document(
        chunks_df, keep_cols, chunk_cols, merge_encoded_chunks, "ids array<int>"
    )


def decode(
    encoded_df: DataFrame,
    tokenizer_file: str | Path,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `ids` and decoded `text`: the tokens, including special tokens, joined by spaces.

    This matches the tokenizer's own decoding, which preserves end-of-word markers. Null and unknown IDs are omitted
    from the text, and a null array is treated as empty. See `encode` for `keep_cols`.
    """
    vocabulary = _load_tokenizer(_read_definition(tokenizer_file)).get_vocab(
        with_added_tokens=True
    )
    vocab_table = pa.table(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )

    def merge_decoded_chunks(
        batch: pa.RecordBatch, doc_offsets: np.ndarray
    ) -> list[pa.Array]:
        is_non_empty = pc.binary_length(batch["text"]).to_numpy() > 0
        texts = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(is_non_empty))[doc_offsets],
            batch["text"].filter(is_non_empty),
        )
        return [
            _merge_lists(batch["ids"], doc_offsets),
            pc.binary_join(texts, pa.scalar(" ", batch["text"].type)),
        ]

    lookup_df = materialize(encoded_df.sparkSession.createDataFrame(vocab_table))
    chunks_df, lookup_pairs = _chunk_and_join(
        encoded_df, keep_cols, col("ids"), lookup_df
    )
    ids, tokens = zip(*lookup_pairs)
    chunk_cols = {
        "ids": F.slice(array(*ids), 1, "length").cast("array<int>"),
        "text": concat_ws(" ", *tokens),
    }
    return _regroup_by_document(
        chunks_df,
        keep_cols,
        chunk_cols,
        merge_decoded_chunks,
        "ids array<int>, text string",
    )


def _build_word_lookup(
    words_df: DataFrame, definition: Broadcast, max_words: int
) -> DataFrame:
    """Build a `word` to `ids` lookup table using the lowest frequency threshold that keeps at most `max_words`."""
    counts_df = materialize(
        words_df.filter(octet_length("word") <= _MAX_LOOKUP_WORD_LENGTH)
        .groupBy("word")
        .count()
    )
    histogram = (
        counts_df.groupBy(least("count", lit(_COUNT_LEVELS)).alias("level"))
        .agg(count("*"))
        .collect()
    )
    is_frequent, total_words = lit(False), 0
    for frequency, n_words in sorted(histogram, reverse=True):
        total_words += n_words
        if total_words > max_words:
            break
        is_frequent = col("count") >= frequency
    ids = map_texts(
        col("word"), lambda words: _encode_words(words, definition.value), "array<int>"
    )
    return materialize(counts_df.filter(is_frequent).select("word", ids.alias("ids")))


def _chunk_and_join(
    df: DataFrame, keep_cols: Sequence[str], array_col: Column, lookup_df: DataFrame
) -> tuple[DataFrame, list[tuple[Column, Column]]]:
    """Split each array into chunks and broadcast join every element to a size-limited key-value lookup table.

    Returns:
        A DataFrame with at least one chunk per array, including its `position` and `length`, and the (key, value)
        columns for each element of a chunk.
    """
    passthrough_cols = [
        column(name).alias(f"kept{i}") for i, name in enumerate(keep_cols)
    ]
    size, start = F.size("values"), col("start")
    chunk_starts = sequence(lit(0), greatest(size - 1, lit(0)), lit(_CHUNK_SIZE))
    join_keys = [
        get("values", start + offset).alias(f"key{offset}")
        for offset in range(_CHUNK_SIZE)
    ]
    chunks_df = (
        df.select(*passthrough_cols, coalesce(array_col, array()).alias("values"))
        .select("*", posexplode(chunk_starts).alias("position", "start"))
        .select("*", least(size - start, lit(_CHUNK_SIZE)).alias("length"), *join_keys)
        .drop("values")
    )
    for offset in range(_CHUNK_SIZE):
        chunks_df = chunks_df.join(
            broadcast(lookup_df.toDF(f"key{offset}", f"value{offset}")),
            f"key{offset}",
            "left",
        )
    return chunks_df, [
        (col(f"key{offset}"), col(f"value{offset}")) for offset in range(_CHUNK_SIZE)
    ]


def _regroup_by_document(
    chunks_df: DataFrame,
    keep_cols: Sequence[str],
    chunk_cols: Mapping[str, Column],
    merge_fn: Callable[[pa.RecordBatch, np.ndarray], list[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Merge chunks into one row per document, with the columns returned by `merge_fn(batch, doc_offsets)`.

    Broadcast joins keep a document's chunks contiguous and ordered, so they can be merged within each partition.
    A `groupBy` would shuffle every token in the corpus.
    """
    passthrough_cols = [f"kept{i}" for i in range(len(keep_cols))]
    output_schema = StructType.fromDDL(output_ddl)

    def regroup_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_on_document_boundaries(batches):
            positions = batch["position"].to_numpy()
            if ((positions != 0) & (np.diff(positions, prepend=-1) != 1)).any():
                raise RuntimeError(
                    "the positions of a document did not arrive together"
                )
            doc_starts = np.flatnonzero(positions == 0)
            columns = [
                *[batch[name].take(doc_starts) for name in passthrough_cols],
                *merge_fn(batch, np.append(doc_starts, len(batch))),
            ]
            yield pa.record_batch(columns, [*passthrough_cols, *output_schema.names])

    add_library_to_worker_path(chunks_df.sparkSession)
    input_df = chunks_df.select(
        *passthrough_cols,
        "position",
        *[expr.alias(name) for name, expr in chunk_cols.items()],
    )
    return input_df.mapInArrow(
        regroup_partition,
        StructType([*chunks_df.select(*passthrough_cols).schema, *output_schema]),
    ).toDF(*keep_cols, *output_schema.names)


def _merge_lists(lists: pa.Array, doc_offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(lists.offsets.take(doc_offsets), lists.values)


def _rebatch_on_document_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `_BLOCK_BYTES` without splitting a document across batches."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffered_bytes += batch.nbytes
        doc_starts = np.flatnonzero(batch["position"].to_numpy()[1:] == 0) + 1
        if buffered_bytes >= _BLOCK_BYTES and len(doc_starts):
            yield pa.concat_batches([*buffer, batch.slice(0, doc_starts[-1])])
            buffer = []
            buffered_bytes = 0
            batch = batch.slice(doc_starts[-1])
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_words(words: pa.Array, definition: str) -> pa.Array:
    # Disable tokenizer parallelism by default because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    batches = (
        words.slice(start, _WORDS_PER_CALL)
        for start in range(0, max(len(words), 1), _WORDS_PER_CALL)
    )
    tokenizer = _load_tokenizer(definition)
    return pa.concat_arrays(
        [_encode_word_batch(batch.to_pylist(), tokenizer) for batch in batches]
    )


def _encode_word_batch(words: list[str], tokenizer: Tokenizer) -> pa.Array:
    """Return each word's token IDs, encoding the words as one delimited string to amortize per-text overhead.

    Falls back to encoding words individually if the separators cannot be distinguished from the words' own tokens.
    """

    def encode_texts(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    separator_ids, ids = (
        np.array(text_ids, np.int32)
        for text_ids in encode_texts([_SEPARATOR, _SEPARATOR.join(["", *words, ""])])
    )
    separator_positions = (
        np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else []
    )
    if len(separator_positions) != len(words) + 1:
        return pa.array(encode_texts(words), pa.list_(pa.int32()))
    return pa.ListArray.from_arrays(
        separator_positions - np.arange(len(separator_positions)),
        np.delete(ids, separator_positions),
    )


def _read_definition(tokenizer_file: str | Path) -> str:
    if Path(tokenizer_file).stat().st_size > _MAX_DEFINITION_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to broadcast")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(definition)
    combined_ids, first_ids, second_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("a \n b", "a", "b")
    )
    if combined_ids != first_ids + second_ids or tokenizer.decoder is not None:
        raise ValueError(
            f"{tokenizer_file} must drop white space and decode by joining its pieces"
        )
    return definition


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
