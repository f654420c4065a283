"""Corpus-wide substring deduplication using content-defined chunking.

Texts are split into chunks, and only chunk digests and positions are shuffled. The first occurrence
of each digest is kept. Adjacent duplicates are merged into spans, which are removed if long enough.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from barflow.llm.chunking import compute_chunk_digests
from barflow.llm.rows import row_key, unwrap_docs, wrap_docs

CHUNK_RADIUS = 64
MIN_BYTES = 128

_WHITESPACE_PATTERN = re.compile(rb"\s")
_MAX_WORD_BYTES = 32
# Chunk start (high bits) and end (low bits) are packed into ``place`` to reduce shuffle size.
_END_BITS = 32

_OCCURRENCE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int32(),
        "place": pa.int64(),
        "digest": pa.int64(),
    }
)
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_EDIT_TYPE = pa.struct([("text", pa.binary()), ("spans", pa.list_(_SPAN_TYPE))])


def dedupe_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, reach: int = CHUNK_RADIUS
) -> DataFrame:
    """Remove passages from ``text`` that occur earlier in the same document or in an earlier one.

    ``removed_spans`` holds their ``start`` and exclusive ``end`` as code point offsets into the
    original text, and ``removed_chars`` their total length. An isolated duplicate shorter than
    ``min_bytes`` is always kept. One of at least ``min_bytes + 2 * reach`` bytes (about 45 words by
    default) is always removed, except for up to ``reach`` bytes and a partial word at either end.
    A run of one repeated word or phrase counts as a duplicate from the second repetition onward.

    Documents are ordered by ``doc_id``, nulls last. Duplicate rows are treated as one document and
    get the same result, while different texts with the same ID are separate documents. Null and
    empty texts are unchanged.
    Texts are not truncated, empty input returns no rows, and existing output columns are overwritten.
    """
    keyed_docs = wrap_docs(docs, key=row_key("text"), data=F.col("text").cast("binary"))
    texts = keyed_docs.where(F.length("data") > 0).select("key.*", "data")
    # Sort so that each batch sees its earliest occurrences first and retries produce the same batches.
    texts = texts.sortWithinPartitions(F.asc_nulls_last("doc_id"), "version")
    occurrences = texts.mapInArrow(
        partial(_extract_chunk_occurrences, reach),
        from_arrow_schema(_OCCURRENCE_SCHEMA),
    )
    duplicates = _find_duplicate_occurrences(occurrences).groupBy(
        F.struct("doc_id", "version").alias("key")
    )
    duplicates = duplicates.agg(F.sort_array(F.collect_set("place")).alias("places"))

    @F.arrow_udf(from_arrow_type(_EDIT_TYPE))
    def remove_spans(texts: pa.Array, packed_spans: pa.Array) -> pa.Array:
        edits = [
            (
                _remove_duplicate_spans(
                    text.as_py(), spans.values.to_numpy(), min_bytes
                )
                if text.is_valid
                else (None, [])
            )
            for text, spans in zip(texts, packed_spans)
        ]
        return pa.array(edits, _EDIT_TYPE)

    # Only texts with duplicate chunks are serialized to Python, and only modified ones are returned.
    affected_text = F.when(
        F.col("places").isNotNull(), F.col("doc.text").cast("binary")
    )
    df = keyed_docs.drop("data").join(duplicates, "key", "left")
    df = df.withColumn("edit", remove_spans(affected_text, "places"))
    text = F.coalesce(F.col("edit.text").cast("string"), "doc.text")
    removed_chars = F.zeroifnull(F.length("doc.text") - F.length(text)).cast("long")
    return unwrap_docs(
        df, text=text, removed_chars=removed_chars, removed_spans=F.col("edit.spans")
    )


def _extract_chunk_occurrences(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk. A null digest marks a duplicate of an earlier chunk in the same batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        chunks = [compute_chunk_digests(data.as_py(), reach) for data in batch["data"]]
        starts, ends, digests = map(np.concatenate, zip(*chunks))
        is_batch_duplicate = np.ones(len(digests), bool)
        is_batch_duplicate[np.unique(digests, return_index=True)[1]] = False

        keys = list(zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist()))
        is_new_doc = np.array(
            [key != previous_key for key, previous_key in zip(keys, [None, *keys])]
        )
        row_indices = np.repeat(
            np.arange(len(keys)), [len(doc_chunks[0]) for doc_chunks in chunks]
        )
        columns = [
            batch["doc_id"].take(row_indices),
            batch["version"].take(row_indices),
            starts << _END_BITS | ends,
            pa.array(digests, mask=is_batch_duplicate),
        ]
        yield pa.record_batch(columns, _OCCURRENCE_SCHEMA).filter(
            is_new_doc[row_indices]
        )


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each digest.

    To limit skew from frequent chunks, each batch contributes at most one row to a digest's window
    partition. Within-batch duplicates are spread across partitions by hash.
    """
    partition_key = F.coalesce("digest", F.xxhash64("doc_id", "version", "place"))
    window = Window.partitionBy("contest").orderBy(
        F.asc_nulls_last("doc_id"), "version", "place"
    )
    keyed = occurrences.withColumns(
        {"contest": partition_key, "is_settled": F.isnull("digest")}
    )
    ranked = keyed.withColumn("rank", F.rank().over(window))
    return ranked.where(F.col("is_settled") | (F.col("rank") > 1))


def _remove_duplicate_spans(
    data: bytes, packed_spans: np.ndarray, min_bytes: int
) -> tuple[bytes | None, list]:
    """Remove long runs of duplicate chunks. Return the new text (None if unchanged) and removed spans."""
    starts, ends = np.divmod(packed_spans, 1 << _END_BITS)
    is_span_start = np.append(True, starts[1:] > ends[:-1])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    is_long = ends - starts >= min_bytes

    segments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
        start, end = _snap_to_word_boundaries(data, start, end)
        if start < end:
            segments.append(data[byte_offset:start])
            char_start = char_offset + len(segments[-1].decode(errors="replace"))
            byte_offset = end
            char_offset = char_start + len(data[start:end].decode(errors="replace"))
            spans.append((char_start, char_offset))
    return b"".join([*segments, data[byte_offset:]]) if spans else None, spans


def _snap_to_word_boundaries(data: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span to start and end after whitespace, falling back to UTF-8 character boundaries."""
    if start and (
        space := _WHITESPACE_PATTERN.search(data, start - 1, start + _MAX_WORD_BYTES)
    ):
        start = space.end()
    if end < len(data) and (
        space := _WHITESPACE_PATTERN.search(
            data[max(end - _MAX_WORD_BYTES, 0) : end][::-1]
        )
    ):
        end -= space.start()
    while start < end and _is_utf8_continuation(data, start):
        start += 1
    while start < end and _is_utf8_continuation(data, end):
        end -= 1
    return start, end


def _is_utf8_continuation(data: bytes, offset: int) -> bool:
    return offset < len(data) and data[offset] & 0xC0 == 0x80
