"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Documents longer than a sequence are split into pieces, and split further only if the pieces would
otherwise pack poorly. Each sequence is seeded with the piece that is hardest to place (Fleszar and
Hindi, 2002), and a subset-sum search selects the lengths that best fill the remaining space. The
search needs only a histogram of piece lengths, whose size is bounded by the capacity regardless of
corpus size. A single plan therefore covers all documents, and pieces are assigned in parallel.
"""

from bisect import insort
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)
from tokenizers import Tokenizer

from reelstats.llm.columns import (
    BATCH_BYTES,
    unflatten_bytes,
    flatten_bytes,
    limit_arrow_batch_size,
    to_valid_utf8,
    iter_slices,
)
from reelstats.llm.word_encoder import ID_BYTES, ID_TYPE, WordEncoder
from reelstats.operators.ordering import number_rows
from reelstats.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long"

# Pairs of a packing pattern (piece count per length) and the number of sequences that use it.
PackingPlan = list[tuple[Counter, int]]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    digest: Callable[[bytes], int] | None = None,
    max_padding: float = 0.01,
) -> DataFrame:
    """Split documents with ``cut_pieces`` and pack them as in ``pack_pieces``, limiting padding.

    Excluding one sequence, total padding is at most ``max_padding`` pad tokens per token. If the
    piece lengths make that impossible (e.g. most are just over half a sequence), the documents are
    tokenized again and split with the largest stride that meets the limit.
    """
    split_docs = partial(cut_pieces, docs, tokenizer_path, end_id, capacity, digest)
    pieces = materialize(split_docs())
    stride, plan = plan_within_padding_limit(
        _count_pieces_by_length(pieces, capacity), capacity, max_padding
    )
    return _assign_to_sequences(
        pieces if stride == capacity else materialize(split_docs(stride)), plan
    )


def cut_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    digest: Callable[[bytes], int] | None = None,
    stride: int | None = None,
) -> DataFrame:
    """Tokenize documents and split them into pieces, returning one row per piece.

    The output columns are ``doc_id``, ``start``, ``length``, ``doc_tokens`` and packed ``ids``.

    Each document is encoded in full and followed by ``end_id``, so null or empty text yields one
    token. It is split every ``capacity`` tokens, and the remainder every ``stride`` tokens if given.
    Every row is treated as a document, even if its id is null or duplicated. Other columns are
    ignored. If only the plan is needed, pass ``digest`` to reduce each piece's ids to an integer
    before they leave the Python worker.
    """
    limit_arrow_batch_size()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder, stride = WordEncoder(docs.sparkSession, tokenizer), stride or capacity

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], 2 * BATCH_BYTES):
                packed_ids = encoder.encode_whole(batch["text"][row_slice])
                pieces = _build_piece_columns(
                    batch["doc_id"][row_slice], packed_ids, end_id, capacity, stride
                )
                if digest:
                    pieces["ids"] = [digest(ids.as_buffer()) for ids in pieces["ids"]]
                yield pa.record_batch(pieces)

    texts = docs.select(col("doc_id").cast("long"), to_valid_utf8("text")).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(
        tokenize_and_split, f"{_PIECE_SCHEMA}, ids {'long' if digest else 'binary'}"
    )


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add or replace each piece's zero-based ``sequence_id`` and ``offset`` within that sequence.

    Pieces in a sequence are contiguous. Pieces of equal ``length`` are assigned in ``doc_id`` and
    ``start`` order, so the result is independent of partitioning. Empty input yields no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    return _assign_to_sequences(
        pieces, plan_sequences(_count_pieces_by_length(pieces, capacity), capacity)
    )


def build_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    The output columns are ``sequence_id``, ``n_tokens``, ``piece_offsets`` (for attention masks) and
    packed ``ids``. The ids are padded to ``capacity`` unless ``n_tokens`` is already a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    pad_hex = lit(pad_id.to_bytes(ID_BYTES, "little").hex())
    padding = unhex(repeat(pad_hex, pad_length.cast("int")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        concat(ids, padding).alias("ids"),
    )


def plan_within_padding_limit(
    counts: Mapping[int, int], capacity: int, max_padding: float
) -> tuple[int, PackingPlan]:
    """Halve the ``cut_pieces`` stride until padding is within the limit; return the stride and plan.

    Piece counts for each smaller stride are derived from ``counts``, so no documents are read.
    """
    if max_padding < 0:
        raise ValueError("max_padding must not be negative")
    stride = capacity
    token_budget = _count_tokens(counts) * (1 + max_padding)
    while True:
        plan = plan_sequences(_split_piece_counts(counts, capacity, stride), capacity)
        if stride == 1 or (_count_sequences(plan) - 1) * capacity < token_budget:
            return stride, plan
        stride //= 2


def plan_sequences(counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Build a packing plan that uses every piece exactly once, given piece ``counts`` per length.

    Long pieces are best placed early, while many pieces remain to combine them with, but the same
    is true of very common lengths. Both orderings are tried unless longest-first is already optimal.
    """
    longest_first = list(
        _iter_packing_patterns(counts, capacity, lambda length, _: length)
    )
    if (_count_sequences(longest_first) - 1) * capacity < _count_tokens(counts):
        return longest_first
    return min(
        longest_first,
        list(_iter_packing_patterns(counts, capacity, mul)),
        key=_count_sequences,
    )


def find_best_fill(
    lengths: Iterable[int], counts: Mapping[int, int], free_space: int
) -> Counter:
    """Return the piece counts per length that best fill ``free_space``, preferring earlier lengths.

    Solves bounded subset sum with a bitset in which bit ``n`` is set if the sum ``n`` is reachable.
    Pieces of each length are added in groups of 1, 2, 4 and so on (binary splitting), and the
    solution is recovered by backtracking through the saved bitsets.
    """
    reachable = 1
    mask = (2 << free_space) - 1
    steps = []
    for length in lengths:
        available = min(counts[length], free_space // length)
        group_size = 1
        while available:
            copies = min(group_size, available)
            steps.append((length, copies, reachable))
            reachable |= (reachable << length * copies) & mask
            available = available - copies
            group_size = 2 * group_size
        if reachable >> free_space:
            break
    total = reachable.bit_length() - 1
    pattern = Counter()
    for length, copies, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            pattern[length] += copies
            total -= length * copies
    return pattern


def _iter_packing_patterns(
    counts: Mapping[int, int], capacity: int, priority: Callable[[int, int], int]
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns with their repeat counts.

    Each pattern is seeded with a proportional number of pieces of the highest-priority length, and
    the remaining space is then filled. A pattern repeats until too few pieces of one of its lengths
    remain, so the number of patterns depends on the capacity rather than the number of pieces.
    """

    def sort_key(length: int) -> tuple[int, int]:
        return -priority(length, remaining[length]), -length

    remaining = Counter(counts)
    lengths = sorted(remaining, key=sort_key)
    remaining_tokens = _count_tokens(remaining)
    while lengths:
        seed_length = lengths[0]
        seed_count = min(
            -(-remaining[seed_length] * capacity // remaining_tokens),
            capacity // seed_length,
            remaining[seed_length],
        )
        free_space = capacity - seed_count * seed_length
        remaining[seed_length] -= seed_count
        pattern = find_best_fill(
            (length for length in lengths if length <= free_space),
            remaining,
            free_space,
        )
        pattern[seed_length] += seed_count
        remaining[seed_length] += seed_count
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            lengths.remove(length)
            remaining[length] -= copies * repeats
            remaining_tokens -= length * copies * repeats
            if remaining[length]:
                insort(lengths, length, key=sort_key)
        yield pattern, repeats


def _count_tokens(counts: Mapping[int, int]) -> int:
    return sum(map(mul, counts, counts.values()))


def _count_sequences(plan: PackingPlan) -> int:
    return sum(repeats for _, repeats in plan)


def _split_piece_counts(
    counts: Mapping[int, int], capacity: int, stride: int
) -> Counter:
    split_counts = Counter()
    for length, count in counts.items():
        step = capacity if length == capacity else stride
        split_counts[step] += length // step * count
        split_counts[length % step] += count
    del split_counts[0]
    return +split_counts


def _build_piece_columns(
    doc_ids: pa.Array, packed_ids: pa.Array, end_id: int, capacity: int, stride: int
) -> dict:
    data, byte_offsets = flatten_bytes(packed_ids)
    ids = np.insert(data.view(ID_TYPE), byte_offsets[1:] // ID_BYTES, end_id)
    doc_tokens = np.diff(byte_offsets) // ID_BYTES + 1
    n_full, remainder = np.divmod(doc_tokens, capacity)
    doc_index = np.repeat(
        np.arange(len(doc_tokens)), n_full + (remainder + stride - 1) // stride
    )
    remainder_index = (
        np.arange(len(doc_index))
        - np.searchsorted(doc_index, doc_index)
        - n_full[doc_index]
    )
    step = np.where(remainder_index < 0, capacity, stride)
    start = n_full[doc_index] * capacity + remainder_index * step
    length = np.minimum(doc_tokens[doc_index] - start, step)
    piece_ids = unflatten_bytes(
        ids.view(np.uint8), np.append(0, np.cumsum(length)) * ID_BYTES
    )
    return {
        "doc_id": doc_ids.take(doc_index),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_index],
        "ids": piece_ids.cast(pa.binary()),
    }


def _count_pieces_by_length(pieces: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    return counts


def _assign_to_sequences(pieces: DataFrame, plan: PackingPlan) -> DataFrame:
    numbered, _ = number_rows(pieces.orderBy("length", "doc_id", "start"), "offset")
    assigned = numbered.withColumn("sequence_id", _piece_placement(col("offset"), plan))
    return assigned.drop("offset").withColumns(
        {name: col("sequence_id")[name] for name in ("sequence_id", "offset")}
    )


def _piece_placement(row_number: Column, plan: PackingPlan) -> Column:
    """Map a piece's 1-based ``row_number``, ordered by length, to its sequence id and offset."""
    slots, next_sequence_id = [], 0
    for pattern, repeats in plan:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            slots.append((length, next_sequence_id, offset, copies, copies * repeats))
            offset += copies * length
        next_sequence_id += repeats
    slots = np.array(sorted(slots), np.int64).reshape(-1, 5)
    slots, slot_sizes = slots[:, :-1], slots[:, -1]
    slot_starts = np.cumsum(slot_sizes) - slot_sizes + 1

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def lookup_placement(batch: pa.Array) -> pa.Array:
        row_numbers = batch.to_numpy()
        slot_index = np.searchsorted(slot_starts, row_numbers, side="right") - 1
        length, first_sequence_id, first_offset, copies = slots[slot_index].T
        repeat_index, copy_index = np.divmod(
            row_numbers - slot_starts[slot_index], copies
        )
        placements = [
            first_sequence_id + repeat_index,
            first_offset + copy_index * length,
        ]
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    return lookup_placement(row_number)
