"""Format conversations for training, with a loss mask and round-trip validation.

Turns are rendered and validated before the shuffle, so a long conversation does not become a hot
key. They are then shuffled once and streamed into size-bounded parts, so a long conversation is
never held in memory in full.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, call_function, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstats.llm.chat_template import ChatTemplate, unescape
from reelstats.llm.columns import limit_arrow_batch_size, to_valid_utf8, iter_slices

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, text string, loss_spans {_SPANS_TYPE}"
)
_PARTS_SCHEMA = (
    f"conv_id long, section long, part long, text string, loss_spans {_SPANS_TYPE}"
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)
_BATCH_CHARACTERS = 2 << 20
_ROW_OVERHEAD = 200


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Render each turn, returning ``conv_id``, ``turn``, ``role``, ``text`` and ``loss_spans``.

    Spans are code point offsets that cover the messages of ``trained_roles``, excluding template
    markers. A null role or text is treated as empty, duplicate rows are kept as separate turns,
    and other columns are ignored.
    """

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turn, role, text in rows:
            rendered, parsed = template.render(role, text)
            spans = [(parsed.start, parsed.end)] if role in trained_roles else []
            yield conv_id, turn, role, rendered, spans

    key_cols = (col(name).cast("long").alias(name) for name in ("conv_id", "turn"))
    text_cols = (to_valid_utf8(name).alias(name) for name in ("role", "text"))
    return _map_partitions(
        turns.select(*key_cols, *text_cols), render_partition, _TURNS_SCHEMA
    )


def concat_turns(
    formatted_turns: DataFrame,
    section_turns: int | None = 1024,
    part_characters: int = 1 << 20,
) -> DataFrame:
    """Concatenate formatted turns, usually into a single row per conversation.

    Returns ``conv_id``, ``section``, ``part``, ``text`` and ``loss_spans``; order by section and
    part to reconstruct a conversation. Turns are partitioned into sections of ``section_turns``
    turn numbers, and a part ends with the turn that brings it to at least ``part_characters``.
    With ``section_turns=None``, a single task emits all of a conversation's parts in order.

    Null turn numbers sort last, and ties are broken by role and text. Rows with a null ``conv_id``
    form one conversation.
    """

    def concat_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, turns in groupby(rows, itemgetter(0, 1)):
            for part, (text, spans) in enumerate(_parts(turns, part_characters)):
                yield *key, part, text, spans

    turn = coalesce("turn", lit((1 << 63) - 1))
    section = (
        call_function("div", turn, lit(section_turns)) if section_turns else lit(0)
    )
    partitioned_df = formatted_turns.withColumn(
        "section", section.cast("long")
    ).repartition("conv_id", "section")
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("turn"), "role", "text"
    )
    return _map_partitions(
        sorted_df.select("conv_id", "section", "text", "loss_spans"),
        concat_partition,
        _PARTS_SCHEMA,
    )


def audit_conversations(
    formatted_turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Concatenate formatted turns, re-parse each conversation, and return its counts and digests.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline.
    ``loss_sha256`` hashes all unescaped text under the loss mask. SHA-256 must be computed
    sequentially, so each conversation is streamed through a single task, one part at a time.
    """

    def audit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in parts:
                formatted_chars += len(text)
                for turn in template.parse(text):
                    turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                    n_turns += 1
                for span in spans:
                    loss_text = unescape(text[span["start"] : span["end"]])
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    parts_df = concat_turns(formatted_turns, section_turns=None).select(
        "conv_id", "text", "loss_spans"
    )
    return _map_partitions(parts_df, audit_partition, _AUDIT_SCHEMA)


def _parts(turns: Iterable[tuple], part_characters: int) -> Iterator[tuple[str, list]]:
    texts, spans, offset = [], [], 0
    for *_, text, turn_spans in turns:
        texts.append(text)
        spans += [(offset + span["start"], offset + span["end"]) for span in turn_spans]
        offset += len(text)
        if offset >= part_characters:
            yield "".join(texts), spans
            texts, spans, offset = [], [], 0
    if texts:
        yield "".join(texts), spans


def _map_partitions(df: DataFrame, func, schema_ddl: str) -> DataFrame:
    """Stream each partition's rows through ``func``, using size-bounded Arrow batches."""
    limit_arrow_batch_size()
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield from zip(
                    *(column[row_slice].to_pylist() for column in batch.columns)
                )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_size += _ROW_OVERHEAD + sum(
                len(value) for value in row if isinstance(value, str)
            )
            if buffer_size >= _BATCH_CHARACTERS:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_batches, schema)
