"""Convert conversations to token ids and loss masks.

The chat template is `<s>role[INST]text[/INST]</s>` for prompt turns and
`<s>assistant[REPLY]text[/REPLY]</s>` for the replies the model is trained on. Roles and texts are
encoded separately, and special tokens are inserted between them as reserved ids. As a result, no
token spans a boundary and content cannot inject a special token. Literal special tokens in content
are also escaped, which keeps the decoded text as unambiguous as the ids.
"""

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frostline.llm.blocks import pack, unpack
from frostline.llm.expressions import text_or_empty
from frostline.llm.words import lengths_to_offsets
from frostline.operators.ranking import asc_nulls_last

SPECIAL_TOKENS = ("<s>", "</s>", "[INST]", "[/INST]", "[REPLY]", "[/REPLY]")
ASSISTANT = "assistant"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Matches after a special token's first character when the rest follows, after any backslashes.
_INSIDE_SPECIAL_TOKEN = "|".join(
    rf"(?<={re.escape(m[0])})(?=\\*{re.escape(m[1:])})" for m in SPECIAL_TOKENS
)
_TO_ESCAPE = re.compile(rf"([<\[])(?:{_INSIDE_SPECIAL_TOKEN})")
_ESCAPED = re.compile(rf"([<\[])(?:{_INSIDE_SPECIAL_TOKEN})\\")
# BPE merging is slow on very long runs, so encode in chunks, split before a space where possible.
_CHUNK_PATTERN = re.compile(r".{1,8192}\Z|.{1,8192}(?<=\S)(?= )|.{1,8192}", re.DOTALL)
# Segments of a turn: start token, role, opening token, text, closing tokens.
_SEGMENTS, _TEXT_SEGMENT = 5, 3
_BATCH_SIZE = 500_000

_FORMATTED_SCHEMA = (
    "conv_id bigint, section bigint, part int, whole boolean, "
    "input_ids array<int>, loss_mask array<boolean>"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint, loss_tokens bigint"
)
_REDUCED_SCHEMA = (
    "conv_id bigint, section bigint, part int, ids binary, mask binary, "
    f"digest struct<{_DIGEST_SCHEMA}>"
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting conversations into rows.

    Each range of `section_turns` turn numbers is formatted independently, and a row ends with the
    turn that brings it to `part_tokens`. With `learn_to_stop`, the loss mask includes a reply's
    closing special tokens as well as its text.
    """

    section_turns: int = 4096
    part_tokens: int = 262_144
    learn_to_stop: bool = False


def escape(text: str) -> str:
    r"""Escape special tokens with a backslash: `</s>` becomes `<\/s>`, which becomes `<\\/s>`."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse `escape` to restore the original text."""
    return _ESCAPED.sub(r"\1", text)


def read_vocabulary(path: str | None = None) -> bytes:
    """Read a BPE ranks file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()


class ChatCodec:
    """A byte-level BPE tokenizer that reserves the ids after its vocabulary for `SPECIAL_TOKENS`."""

    def __init__(self, vocabulary: bytes) -> None:
        entries = map(bytes.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.first_reserved = max(ranks.values()) + 1
        self.reserved = {
            special_token: self.first_reserved + i
            for i, special_token in enumerate(SPECIAL_TOKENS)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.reserved,
        )

    def segments(self, role: str, text: str) -> list[list[int]]:
        """Return the token ids for each segment of a turn."""
        opening, closing = (
            ("[REPLY]", "[/REPLY]") if role == ASSISTANT else ("[INST]", "[/INST]")
        )
        return [
            [self.reserved["<s>"]],
            self._encode(role),
            [self.reserved[opening]],
            self._encode(text),
            [self.reserved[closing], self.reserved["</s>"]],
        ]

    def _encode(self, content: str) -> list[int]:
        chunks = _CHUNK_PATTERN.findall(escape(content))
        return list(chain.from_iterable(map(self._encoding.encode_ordinary, chunks)))

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens and leaving content escaped."""
        return self._encoding.decode(ids.tolist())

    def contents(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """Return the original text of each span of non-special tokens selected by `mask`."""
        is_boundary = np.diff(
            mask & (ids < self.first_reserved), prepend=False, append=False
        )
        spans = np.flatnonzero(is_boundary).reshape(-1, 2)
        return [unescape(self.render(ids[start:stop])) for start, stop in spans]

    def turns(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Decode token ids into a (role, text) pair for each turn."""
        for start, opening, closing, _ in np.flatnonzero(
            ids >= self.first_reserved
        ).reshape(-1, 4):
            role = ids[start + 1 : opening]
            text = ids[opening + 1 : closing]
            yield unescape(self.render(role)), unescape(self.render(text))


def format_conversations(
    turns: DataFrame, vocabulary: bytes, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) as `input_ids` with a `loss_mask`.

    A typical conversation produces one row in section 0, flagged as `whole`. A very long one is
    split into several rows, ordered by `section` (nulls last) and `part`, so that no task holds all
    of it in memory. Nothing is truncated.

    Turns are ordered by number (nulls last), with ties broken by role and text. Duplicate rows are
    kept. A null role or text is treated as empty, and rows with a null `conv_id` form a single
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_vocab = turns.sparkSession.sparkContext.broadcast(vocabulary)
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def format_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return _batch_rows(
            _format_sections(rows, ChatCodec(broadcast_vocab.value), config), schema
        )

    sectioned_turns = turns.select(
        col("conv_id").cast("bigint"),
        expr(f"turn div {config.section_turns:d}").alias("section"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    # A sentinel row with a null role in section 0 indicates that the conversation has other sections.
    sentinels = sectioned_turns.where("NOT section <=> 0").select(
        "conv_id", lit(0).alias("section")
    )
    return (
        sectioned_turns.unionByName(sentinels.distinct(), allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            *asc_nulls_last("conv_id", "section", "turn", "role", "text")
        )
        .mapInArrow(format_partition, _FORMATTED_SCHEMA)
    )


def digest_conversations(formatted: DataFrame, vocabulary: bytes) -> DataFrame:
    """Decode formatted conversations and compute digests for validation against the source.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline. `loss_chars`
    and `loss_sha256` cover the unescaped text selected by the loss mask, and `formatted_chars` is
    the length of the rendered template.

    A `whole` conversation is digested map-side, so its tokens are never shuffled. Rows of other
    conversations are compressed, sorted and streamed through the hash one at a time.
    """
    broadcast_vocab = formatted.sparkSession.sparkContext.broadcast(vocabulary)
    reduced_schema = to_arrow_schema(StructType.fromDDL(_REDUCED_SCHEMA))
    digest_schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def digest_or_pack_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(broadcast_vocab.value)
        rows = (row for batch in batches for row in batch.to_struct_array())
        return _batch_rows(
            (_digest_or_pack(row, codec) for row in rows), reduced_schema
        )

    def finalize_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(broadcast_vocab.value)
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = (parts for _, parts in groupby(rows, itemgetter("conv_id")))
        return _batch_rows(
            (_final_digest(parts, codec) for parts in conversations), digest_schema
        )

    return (
        formatted.select(
            "conv_id", "section", "part", "whole", "input_ids", "loss_mask"
        )
        .mapInArrow(digest_or_pack_rows, _REDUCED_SCHEMA)
        .repartition("conv_id")
        .sortWithinPartitions(*asc_nulls_last("conv_id", "section", "part"))
        .mapInArrow(finalize_digests, _DIGEST_SCHEMA)
    )


def _format_sections(
    rows: Iterable[dict], codec: ChatCodec, config: ChunkingConfig
) -> Iterator[dict]:
    for (conv_id, section), turns in groupby(rows, itemgetter("conv_id", "section")):
        for part, (segments, reply_flags, is_only_part) in enumerate(
            _split_into_parts(turns, codec, config.part_tokens)
        ):
            ids, mask = _build_ids_and_loss_mask(
                segments, reply_flags, config.learn_to_stop
            )
            key_fields = {"conv_id": conv_id, "section": section, "part": part}
            token_fields = {"input_ids": ids, "loss_mask": mask, "n_tokens": len(ids)}
            yield {**key_fields, "whole": is_only_part and section == 0, **token_fields}


def _split_into_parts(
    turns: Iterable[dict], codec: ChatCodec, part_tokens: int
) -> Iterator[tuple[list[list[int]], list[bool], bool]]:
    """Yield each part's segments, per-turn reply flags, and whether it is the only known part."""
    segments = []
    reply_flags = []
    n_tokens = 0
    is_only_part = True
    for turn in turns:
        if turn["role"] is None:
            is_only_part = False
            continue
        if n_tokens >= part_tokens:
            yield segments, reply_flags, False
            segments = []
            reply_flags = []
            n_tokens = 0
            is_only_part = False
        segments += codec.segments(turn["role"], turn["text"])
        reply_flags.append(turn["role"] == ASSISTANT)
        n_tokens += sum(map(len, segments[-_SEGMENTS:]))
    if segments:
        yield segments, reply_flags, is_only_part


def _build_ids_and_loss_mask(
    segments: Sequence[list[int]], reply_flags: Sequence[bool], learn_to_stop: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the segments and build the loss mask as the prefix sum of a difference array."""
    offsets = lengths_to_offsets([len(segment) for segment in segments])
    reply_text_indices = np.flatnonzero(reply_flags) * _SEGMENTS + _TEXT_SEGMENT
    mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
    mask_deltas[offsets[reply_text_indices]] += 1
    mask_deltas[offsets[reply_text_indices + (2 if learn_to_stop else 1)]] -= 1
    ids = np.fromiter(chain.from_iterable(segments), np.int32, offsets[-1])
    return ids, np.cumsum(mask_deltas[:-1]) > 0


def _digest_or_pack(row: pa.StructScalar, codec: ChatCodec) -> dict:
    ids = np.asarray(row["input_ids"].values)
    mask = np.asarray(row["loss_mask"].values)
    reduced = {name: row[name].as_py() for name in ("conv_id", "section", "part")}
    if row["whole"].as_py():
        reduced["digest"] = _digest(reduced["conv_id"], [(ids, mask)], codec)
    else:
        reduced.update(ids=pack(ids.astype(np.int64)), mask=pack(mask.astype(np.int64)))
    return {**reduced, "n_tokens": len(ids)}


def _final_digest(rows: Iterator[dict], codec: ChatCodec) -> dict:
    first_row = next(rows)
    parts = (
        (unpack(row["ids"]), unpack(row["mask"]) > 0)
        for row in chain([first_row], rows)
    )
    return first_row["digest"] or _digest(first_row["conv_id"], parts, codec)


def _digest(conv_id: int | None, parts: Iterable[tuple], codec: ChatCodec) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens"], 0
    )
    for ids, mask in parts:
        for role, text in codec.turns(ids):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for text in codec.contents(ids, mask):
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
        counts["formatted_chars"] += len(codec.render(ids))
        counts["n_tokens"] += len(ids)
        counts["loss_tokens"] += int(mask.sum())
    hashes = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **hashes}


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches bounded by token count."""
    pending, n_tokens = [], 0
    for row in rows:
        pending.append(row)
        n_tokens += row["n_tokens"]
        if n_tokens >= _BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, n_tokens = [], 0
    yield pa.RecordBatch.from_pylist(pending, schema)
