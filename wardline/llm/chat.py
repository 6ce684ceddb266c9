"""Format conversations as chat-templated training text with a loss mask, and parse that text.

    <s>[SYS]system text[/SYS][INST]user text[/INST][ANS]assistant text</s>[ROLE]tool[TEXT]...[/ROLE]

Within a turn, backslashes are doubled and control strings are escaped with a backslash after their
first character, as in `<\\/s>`. Every control string in the output is therefore a real delimiter,
and the escaping is reversible.

Batch assembly is vectorized: offsets are computed from the segment lengths, and each segment type
is scattered into one preallocated Arrow buffer. No per-turn Python strings are created.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardline.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from wardline.llm.frames import annotate, settled, text_of
from wardline.operators.lookups import lookup_join
from wardline.operators.scans import scan, sum_before

BOS_TOKEN = "<s>"
# Opening and closing delimiters per role. Any other role is written as NAMED_ROLE plus its name.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
NAMED_ROLE = "[ROLE]"
NAMED_MARKS = ("[TEXT]", "[/ROLE]")
TRAINED_ROLE = "assistant"
# When sizing parts, every TURN_BYTES bytes of a turn count as one additional turn.
TURN_BYTES = 16 << 10

_HEADERS, _FOOTERS = zip(*ROLE_DELIMITERS.values(), NAMED_MARKS)
CONTROL_STRINGS = (BOS_TOKEN, NAMED_ROLE, *_HEADERS, *_FOOTERS)

_TURN_COLUMNS = ("turn", "role", "text")
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_chats(turns: DataFrame, turns_per_part: int = 1000) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) as rows of (conv_id, part, formatted, loss_spans).

    A conversation is one row, of part 0, unless it has more than `turns_per_part` turns. Then it is
    cut into consecutive parts of that many, which different tasks format, however its turns are
    numbered. The loss spans are the assistant's escaped texts, in code points of `formatted` from
    `start` up to `end`.

    A null text or role is empty. A null turn comes first, turns that tie go by role and text, and
    repeated rows stay. Rows without a conv_id are one conversation. Other columns are ignored, and
    an empty table gives no rows.
    """
    single_part, multipart = _format_single_and_multipart(turns, turns_per_part)
    return single_part.unionByName(multipart)


def compute_chat_digests(turns: DataFrame, turns_per_part: int = 1000) -> DataFrame:
    """Format `turns`, parse the result, and return per-conversation digests for auditing.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (of the unescaped text in the loss spans), and formatted_chars. Each
    part is parsed in the task that formatted it. Only SHA-256 is sequential, so the parts of a long
    conversation are then streamed in order through a single task.
    """
    typed_turns = turns.withColumn("conv_id", col("conv_id").cast("long"))
    single_part, multipart = map(
        _parse_formatted_parts,
        _format_single_and_multipart(typed_turns, turns_per_part),
    )
    sorted_parts = multipart.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part.union(sorted_parts).mapInArrow(
        _digest_conversations, from_arrow_schema(_DIGEST_SCHEMA)
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one (role, text) pair per turn."""
    role_by_header = dict(zip(_HEADERS, ROLE_DELIMITERS))
    _, *segments = _CONTROL_PATTERN.split(formatted)
    turns = []
    for control, content in zip(segments[::2], segments[1::2]):
        if control == NAMED_ROLE:
            role_by_header[NAMED_MARKS[0]] = unescape(content)
        elif control in _HEADERS:
            turns.append((role_by_header[control], unescape(content)))
    return turns


def unescape(text: str) -> str:
    """Reverse the escaping applied during formatting, e.g. for the text of a loss span."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def _format_single_and_multipart(
    turns: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Return the formatted single-part and multipart conversations as separate DataFrames."""
    text_columns = (text_of(name).alias(name) for name in ("role", "text"))
    df = turns.select("conv_id", col("turn").cast("long"), *text_columns)
    df = df.withColumn("size", expr("octet_length(role) + octet_length(text)"))
    df = df.withColumn("load", expr(f"1 + size div {TURN_BYTES}"))
    totals = df.groupBy("conv_id").agg(F.sum("load").alias("total"))
    oversized = settled(totals.where(col("total") > turns_per_part))
    joined = lookup_join(df, oversized, ["conv_id"], null_is_key=True)
    single_part = joined.where("total IS NULL")
    multipart = joined.where("total IS NOT NULL")
    with_offsets = scan(
        multipart, ["conv_id"], _TURN_COLUMNS, {"before": sum_before("load")}
    )
    return (
        _format_parts(single_part.withColumn("part", lit(0).cast("long"))),
        _format_parts(
            with_offsets.withColumn("part", expr(f"before div {turns_per_part}"))
        ),
    )


def _format_parts(turns: DataFrame) -> DataFrame:
    parts = turns.groupBy("conv_id", "part").agg(
        sort_array(collect_list(struct(*_TURN_COLUMNS))).alias("turns"),
        F.sum("size").alias("size"),
    )
    fields = "formatted string, loss_spans array<struct<start: long, end: long>>"
    return annotate(parts, col("turns"), fields, _assemble, col("size")).drop(
        "turns", "size"
    )


def _escape_texts(texts: pa.Array) -> RaggedArray:
    texts = pc.replace_substring(texts, "\\", "\\\\")
    for control in CONTROL_STRINGS:
        texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
    return RaggedArray.of_bytes(texts)


def _assemble(conversations: pa.ListArray) -> list[pa.Array]:
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    role_ids = (
        pc.index_in(turns.field("role"), pa.array(list(ROLE_DELIMITERS)))
        .fill_null(len(ROLE_DELIMITERS))
        .to_numpy()
    )
    is_named_role = role_ids == len(ROLE_DELIMITERS)
    is_first_turn = np.bincount(turn_offsets[:-1], minlength=len(turns))

    def take_delimiters(
        delimiters: tuple[str, ...], indices: np.ndarray
    ) -> RaggedArray:
        return RaggedArray.of_bytes(pa.array(delimiters)).take(indices.astype(np.intp))

    segments = [
        take_delimiters(("", BOS_TOKEN), is_first_turn),
        take_delimiters(("", NAMED_ROLE), is_named_role),
        _escape_texts(pc.if_else(is_named_role, turns.field("role"), "")),
        take_delimiters(_HEADERS, role_ids),
        _escape_texts(turns.field("text")),
        take_delimiters(_FOOTERS, role_ids),
    ]
    segments_per_turn = len(segments)
    offsets = lengths_to_offsets(
        np.column_stack([segment.lengths for segment in segments]).ravel()
    )
    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        output[concat_ranges(offsets[i:-1:segments_per_turn], segment.lengths)] = (
            segment.values
        )
    conv_offsets = offsets[turn_offsets * segments_per_turn]
    formatted = pa.StringArray.from_buffers(
        len(conversations), pa.py_buffer(conv_offsets.astype(np.int32)), buffer
    )

    loss_turns = np.flatnonzero(role_ids == list(ROLE_DELIMITERS).index(TRAINED_ROLE))
    span_offsets = np.searchsorted(loss_turns, turn_offsets)
    char_offsets = lengths_to_offsets(output & 0xC0 != 0x80)
    conv_starts = np.repeat(char_offsets[conv_offsets[:-1]], np.diff(span_offsets))
    footer_indices = (loss_turns + 1) * segments_per_turn - 1
    spans = pa.StructArray.from_arrays(
        [
            char_offsets[offsets[footer_indices - 1]] - conv_starts,
            char_offsets[offsets[footer_indices]] - conv_starts,
        ],
        ["start", "end"],
    )
    return [formatted, pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)]


def _parse_formatted_parts(parts: DataFrame) -> DataFrame:
    """Replace each formatted text with its turn count, transcript, loss text and length."""
    source = struct("formatted", "loss_spans")
    size = octet_length("formatted")
    parsed = annotate(
        parts,
        source,
        "n_turns long, transcript string, trained string",
        _parse_batch,
        size,
    )
    return parsed.withColumn("formatted_chars", length("formatted")).drop(
        "formatted", "loss_spans"
    )


def _parse_batch(parts: pa.StructArray) -> list[pa.Array]:
    turn_counts, transcripts, loss_texts = [], [], []
    for formatted, spans in zip(*(column.to_pylist() for column in parts.flatten())):
        turns = parse_turns(formatted)
        turn_counts.append(len(turns))
        transcripts.append("".join(f"{role}\n{text}\n" for role, text in turns))
        loss_texts.append(
            "".join(unescape(formatted[span["start"] : span["end"]]) for span in spans)
        )
    return [pa.array(turn_counts), pa.array(transcripts), pa.array(loss_texts)]


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    rows = (
        dict(zip(_DIGEST_SCHEMA.names, (conv_id, *_compute_digests(conv_parts))))
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"])
    )
    while batch_rows := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(batch_rows, _DIGEST_SCHEMA)


def _compute_digests(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_digest, loss_digest = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        n_turns += part["n_turns"]
        turns_digest.update(part["transcript"].encode())
        loss_chars += len(part["trained"])
        loss_digest.update(part["trained"].encode())
        formatted_chars += part["formatted_chars"]
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
