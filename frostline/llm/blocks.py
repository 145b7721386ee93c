"""Compute corpus-wide n-gram aggregates and join them back to each occurrence.

Exploding n-grams, aggregating them and joining the totals back would shuffle several rows per
word. This module performs the same aggregation and join on arrays instead of rows:

1. Texts are stored as *blocks* of about a million words.
2. Each block pre-aggregates its n-grams and sends them, sorted and compressed, to *shards*
   partitioned by hash range. A block sends each n-gram once, regardless of its frequency.
3. Each shard aggregates its requests and responds to every block in request order, so responses
   do not need to include keys.
4. Blocks are cogrouped with their responses.

The number of shards grows with the corpus, so a task holds one block or one shard of bounded size,
and nothing is broadcast or collected. Above roughly 100 GB of text, a block has too few keys per
shard to pack efficiently. It then sends wider ranges to *relays*, intermediate aggregators that
merge and forward the requests of many blocks and return the responses. The totals do not depend
on the route.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from frostline.llm.words import (
    Words,
    lengths_to_offsets,
    run_starts,
    split_batches,
    tokenize_and_hash,
)
from frostline.sources.scratch import Materializer

BLOCK_WORDS = 1_000_000
SHARD_KEYS = 2_000_000
# Add a hop to the route if packed rows would otherwise hold fewer keys than this.
ROW_KEYS = 128

_REQUEST_SCHEMA = "asker bigint, range bigint, steps binary, values binary"
_RESPONSE_SCHEMA = "asker bigint, range bigint, changes binary"


class Block(NamedTuple):
    """The word hashes of a group of complete texts, with one metadata row per text."""

    rows: pa.StructArray
    words: Words

    def column(self, name: str) -> np.ndarray:
        """Return a metadata column as a NumPy array. The column must not contain nulls."""
        return self.rows.field(name).to_numpy(zero_copy_only=False)


class Route(NamedTuple):
    """A plan for routing keys to shards. Each hop splits a shard range into `fan_out` ranges."""

    n_shards: int
    fan_out: int
    range_shards: int

    @classmethod
    def of(cls, n_words: int, entries_per_word: float) -> "Route":
        """Return the first hop of the shortest route that meets the shard and row size targets."""
        min_shards = max(1, math.ceil(n_words * entries_per_word / SHARD_KEYS))
        max_fan_out = max(2, int(BLOCK_WORDS * entries_per_word / ROW_KEYS))
        hops = next(hops for hops in count(1) if max_fan_out**hops >= min_shards)
        fan_out = math.ceil(min_shards ** (1 / hops))
        return cls(fan_out**hops, fan_out, fan_out ** (hops - 1))

    def next_hop(self) -> "Route":
        """Return the remaining route, which relays use to forward requests."""
        return self._replace(range_shards=self.range_shards // self.fan_out)

    def ranges(self, keys: np.ndarray) -> np.ndarray:
        """Return the destination range id of each key for this hop."""
        return keys // np.uint64((2**64 - 1) // self.n_shards * self.range_shards)


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, splitting them into byte planes so small values compress well."""
    unsigned = np.ascontiguousarray(values).view(np.uint64).ravel()
    width = max(1, math.ceil(int(unsigned.max(initial=0)).bit_length() / 8))
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=width * len(unsigned))
    planes = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in unsigned.view(np.uint8).reshape(-1, 8).T[:width]
    ]
    return b"".join([bytes([width]), *planes, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack` into signed 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view(np.int64).ravel()


def reduce_by_key(
    keys: np.ndarray, values: np.ndarray, combine: np.ufunc
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their reduced values and the inverse indices of `keys`."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_first = run_starts(sorted_keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return (
        sorted_keys[is_first],
        combine.reduceat(values[order], np.flatnonzero(is_first)),
        inverse,
    )


def build_word_blocks(texts: DataFrame, store: Materializer) -> DataFrame:
    """Tokenize the `text` column and materialize it as blocks.

    Each block's `rows` array holds the remaining columns and `n_words` of its texts. Block ids are
    assigned once, at write time, so they are stable across task retries.
    """
    return _encode_and_store_blocks(texts, "text", _encode_blocks, store)


def build_hashed_blocks(texts: DataFrame, store: Materializer) -> DataFrame:
    """Build blocks as `build_word_blocks` does, from a `words` array of precomputed hashes."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _fill_blocks(
            chunk for batch in batches for chunk in _split_hashed_batch(batch)
        )

    return _encode_and_store_blocks(texts, "words", encode, store)


def build_selected_blocks(
    blocks: DataFrame, selection: DataFrame, store: Materializer
) -> DataFrame:
    """Build new blocks from the texts that `selection` identifies by `block` and `position`.

    `selection` must be materialized and unique on that key. Its other columns are appended to the
    metadata rows. Words remain compressed during the shuffle.
    """
    extra_schema = selection.drop("block", "position").schema
    row_type = StructType([*blocks.schema["rows"].dataType.elementType, *extra_schema])

    def filter_block(encoded_block: pa.Table, selected: pa.Table) -> pa.Table:
        (rows, words), selected = decode_block(encoded_block), selected.sort_by(
            "position"
        )
        is_selected = np.isin(np.arange(len(rows)), selected["position"].to_numpy())
        extra_columns = [selected[name].combine_chunks() for name in extra_schema.names]
        rows = pa.StructArray.from_arrays(
            [*rows.filter(is_selected).flatten(), *extra_columns], row_type.names
        )
        block = _encode_block(rows, words.hashes[np.repeat(is_selected, words.lengths)])
        return pa.Table.from_batches([block] if len(rows) else [], block.schema)

    cogrouped = blocks.groupBy("block").cogroup(selection.groupBy("block"))
    return _store_with_block_ids(
        cogrouped.applyInArrow(filter_block, _block_schema(row_type)), store
    )


def _encode_and_store_blocks(
    texts: DataFrame, column: str, encode: Callable, store: Materializer
) -> DataFrame:
    row_type = texts.drop(column).withColumn("n_words", lit(0).cast("bigint")).schema
    return _store_with_block_ids(
        texts.mapInArrow(encode, _block_schema(row_type)), store
    )


def _block_schema(row_type: StructType) -> str:
    return f"rows array<{row_type.simpleString()}>, vocabulary binary, word_ids binary"


def _store_with_block_ids(blocks: DataFrame, store: Materializer) -> DataFrame:
    return store(blocks.withColumn("block", monotonically_increasing_id()))


def _encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _fill_blocks(
        (batch.drop_columns("text"), tokenize_and_hash(batch["text"]))
        for batch in split_batches(batches)
    )


def _split_hashed_batch(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Yield (metadata, words) chunks of about an eighth of a block, split on row boundaries."""
    lengths = batch["words"].value_lengths().to_numpy()
    chunk_starts = np.flatnonzero(run_starts(8 * np.cumsum(lengths) // BLOCK_WORDS))
    for start, stop in pairwise([*chunk_starts.tolist(), len(batch)]):
        chunk = batch[start:stop]
        hashes = chunk["words"].flatten().to_numpy().view(np.uint64)
        yield chunk.drop_columns("words"), Words(
            hashes, lengths_to_offsets(lengths[start:stop])
        )


def _fill_blocks(
    chunks: Iterable[tuple[pa.RecordBatch, Words]],
) -> Iterator[pa.RecordBatch]:
    rows, hashes, size = [], [], 0
    for batch, words in chunks:
        metadata = batch.append_column("n_words", pa.array(words.lengths))
        # Copy the rows, because a view would keep the whole batch's texts in memory.
        rows.append(pa.concat_arrays([metadata.to_struct_array()]))
        hashes.append(words.hashes)
        size += len(words.hashes) + len(batch)
        if size >= BLOCK_WORDS:
            yield _encode_block(pa.concat_arrays(rows), np.concatenate(hashes))
            rows, hashes, size = [], [], 0
    if rows:
        yield _encode_block(pa.concat_arrays(rows), np.concatenate(hashes))


def _encode_block(rows: pa.StructArray, hashes: np.ndarray) -> pa.RecordBatch:
    """Dictionary-encode words by descending frequency, so most occurrences get a small id."""
    vocabulary, counts, inverse = reduce_by_key(
        hashes, np.ones(len(hashes), np.int64), np.add
    )
    frequency_order = np.argsort(-counts, kind="stable")
    columns = {
        "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
        "vocabulary": [pack(vocabulary[frequency_order])],
        "word_ids": [pack(np.argsort(frequency_order)[inverse])],
    }
    return pa.record_batch(columns)


def decode_block(encoded_block: pa.Table) -> Block:
    """Decode the first row of a table from `build_word_blocks` or `build_hashed_blocks`."""
    rows = encoded_block["rows"][0].values
    vocabulary = unpack(encoded_block["vocabulary"][0].as_py()).view(np.uint64)
    hashes = vocabulary[unpack(encoded_block["word_ids"][0].as_py())]
    return Block(
        rows, Words(hashes, lengths_to_offsets(rows.field("n_words").to_numpy()))
    )


def map_with_global_aggregates(
    blocks: DataFrame,
    store: Materializer,
    *,
    entries: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    entries_per_word: float,
    combine: np.ufunc,
    finish: Callable[[Block, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `finish(block, totals)` to each block from `build_word_blocks` and return the rows.

    `entries(block)` returns hashed keys and their integer values. It must be deterministic,
    including in its ordering. `totals` holds one value per entry: the values for its key across all
    blocks, reduced with `combine`. `entries_per_word` is an estimate that only sets the shard count.
    """
    n_words = (
        blocks.select(explode("rows.n_words")).agg(F.sum(col("col") + 1)).first()[0]
    )
    route = Route.of(n_words or 0, entries_per_word)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded_block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            keys, values, _ = reduce_by_key(
                *entries(decode_block(encoded_block)), combine
            )
            if len(keys):
                yield _encode_requests(
                    encoded_block["block"][0].as_py(), route.ranges(keys), keys, values
                )

    def finalize_block(encoded_block: pa.Table, responses: pa.Table) -> pa.Table:
        block = decode_block(encoded_block)
        totals, inverse = reduce_by_key(*entries(block), combine)[1:]
        if len(totals):
            totals ^= _decode_responses(responses)
        return finish(block, totals[inverse])

    responses = _aggregate_requests(
        blocks.mapInArrow(build_requests, _REQUEST_SCHEMA), route, combine, store
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(finalize_block, schema)
    )


def _aggregate_requests(
    requests: DataFrame, route: Route, combine: np.ufunc, store: Materializer
) -> DataFrame:
    """Return one response per request. A range spanning several shards uses one relay per shard."""

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        return _build_responses(shard_requests, combine)

    if route.range_shards == 1:
        return store(
            requests.groupBy("range").applyInArrow(aggregate_shard, _RESPONSE_SCHEMA)
        )

    next_route = route.next_hop()

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        keys, values, _ = reduce_by_key(*_decode_requests(relay_requests)[:2], combine)
        forwarded = _encode_requests(
            relay_requests["relay"][0].as_py(), next_route.ranges(keys), keys, values
        )
        return pa.Table.from_batches([forwarded])

    def forward_responses(relay_requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(relay_requests, combine, _decode_responses(responses))

    relay_id = col("range") * route.range_shards + pmod(
        xxhash64("asker"), route.range_shards
    )
    relays = store(requests.withColumn("relay", relay_id)).groupBy("relay")
    responses = _aggregate_requests(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        next_route,
        combine,
        store,
    )
    return store(
        relays.cogroup(responses.groupBy("asker")).applyInArrow(
            forward_responses, _RESPONSE_SCHEMA
        )
    )


def _encode_requests(
    asker: int, range_ids: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Build one request row per non-empty range, delta-encoding the sorted keys."""
    starts = np.flatnonzero(run_starts(range_ids))
    columns = {
        "asker": np.full(len(starts), asker),
        "range": range_ids[starts].astype(np.int64),
        "steps": [
            pack(np.diff(part, prepend=np.uint64(0)))
            for part in np.split(keys, starts[1:])
        ],
        "values": [pack(part) for part in np.split(values, starts[1:])],
    }
    return pa.record_batch(columns)


def _decode_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated keys and values, and the offsets that split them by request."""
    keys = [
        np.cumsum(unpack(deltas.as_py()).view(np.uint64))
        for deltas in requests["steps"]
    ]
    values = np.concatenate([unpack(part.as_py()) for part in requests["values"]])
    return (
        np.concatenate(keys),
        values,
        lengths_to_offsets([len(part) for part in keys])[1:-1],
    )


def _build_responses(
    requests: pa.Table, combine: np.ufunc, global_deltas: np.ndarray | int = 0
) -> pa.Table:
    """Encode each total as an XOR delta from the requester's value. Most deltas are zero.

    Relays pass `global_deltas`, the XOR of the global totals and their own partial aggregates.
    """
    keys, values, offsets = _decode_requests(requests)
    totals, inverse = reduce_by_key(keys, values, combine)[1:]
    totals ^= global_deltas
    deltas = [pack(part) for part in np.split(totals[inverse] ^ values, offsets)]
    return requests.select(["asker", "range"]).append_column(
        "changes", pa.array(deltas)
    )


def _decode_responses(responses: pa.Table) -> np.ndarray:
    """Decode one requester's responses into XOR deltas, in key order."""
    packed_deltas = responses.sort_by("range")["changes"].to_pylist()
    return np.concatenate([unpack(packed) for packed in packed_deltas])
