"""Compute exact corpus-wide word n-gram counts and join them back to the documents that contain them.

Documents are tokenized once and stored in blocks of a few megabytes. Each block sends its distinct n-grams and their
local counts to shards partitioned by hash range. Each shard sums the counts and responds with only the totals, in
request order. An n-gram is therefore shuffled once per block that contains it, as ten bytes, and even a hot key that
appears in every document adds only one entry per block to its shard.

Fan-in per shard is bounded. If a corpus has more blocks than that limit, they are partitioned into regions with their
own shards, which pre-aggregate the region's counts and forward requests to the shards of parent regions. With this
tree aggregation, neither a shard's input nor the number of messages per block grows with the corpus. One level
handles about 32 GB of text, and two levels handle 256 TB.

Words and n-grams are represented by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from epitally.llm.workspace import Workspace

BLOCK_BYTES = 4 << 20
KEYS_PER_SHARD = 1_000_000
ASKERS_PER_SHARD = 8192

# Nearly all counts fit in one byte. This sentinel means that the full count is stored in the `large` column.
_ESCAPE = 255
_COUNTS_SCHEMA = "small binary, large binary"

# `asker` identifies the requester: a block, or a regional shard that forwards the requests it received.
_REQUEST_SCHEMA = f"asker long, shard long, keys binary, {_COUNTS_SCHEMA}"
_RESPONSE_SCHEMA = (
    f"asker long, shard long, {_COUNTS_SCHEMA}, n_counted long, n_distinct long"
)

# Arbitrary 64-bit values: the context before a document's first token, and an odd multiplier for hashing.
_START_TOKEN = np.uint64(0x243F6A8885A308D3)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Block:
    """A batch of tokenized documents: their non-text columns, token counts, and a flat array of token hashes."""

    rows: pa.Table
    lengths: np.ndarray
    tokens: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.lengths)

    @property
    def starts(self) -> np.ndarray:
        return self.ends - self.lengths

    @property
    def owners(self) -> np.ndarray:
        """The document index of each token."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag `values` by one token within each document, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts[self.lengths > 0]] = fill_value
        return shifted

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token. N-grams are shorter near the start of a document."""
        keys = self.tokens
        for _ in range(n - 1):
            keys = mix_hashes(self.previous(keys, _START_TOKEN)) + self.tokens
        return keys


class KeyRuns:
    """Groups hashes into runs of equal values with a stable sort. `keys` holds the sorted distinct hashes."""

    def __init__(self, hashes: np.ndarray):
        # sort is much faster than argsort, so pack each index into the low bits of its hash.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        packed = hashes & ~index_mask
        packed |= np.arange(len(hashes), dtype=np.uint64)
        packed.sort()
        packed &= index_mask
        self._order = packed.view(np.int64)
        sorted_hashes = hashes[self._order]
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            full_hash_order = np.argsort(sorted_hashes, kind="stable")
            self._order = self._order[full_hash_order]
            sorted_hashes = sorted_hashes[full_hash_order]
        self._starts = run_starts(sorted_hashes)
        self.keys = sorted_hashes[self._starts]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by key."""
        return np.add.reduceat(values[self._order], self._starts, dtype=np.int64)

    def spread(self, per_key: np.ndarray) -> np.ndarray:
        """Map per-key values back to the original input positions."""
        return self._unsorted(
            np.repeat(per_key, np.diff(self._starts, append=len(self._order)))
        )

    def counts_within(self, group_ids: np.ndarray) -> np.ndarray:
        """Return how often each position's key occurs within its group. `group_ids` must be sorted."""
        is_run_start = np.zeros(len(group_ids), bool)
        is_run_start[self._starts] = is_run_start[
            run_starts(group_ids[self._order])
        ] = True
        run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(group_ids))
        return self._unsorted(np.repeat(run_lengths, run_lengths))

    def _unsorted(self, sorted_values: np.ndarray) -> np.ndarray:
        values = np.empty_like(sorted_values)
        values[self._order] = sorted_values
        return values


def mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(31))) * _MULTIPLIER


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the equal-length arrays starts a new run of values."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_run_start)


def slices_by_size(
    batch: pa.RecordBatch | pa.Array, sizes: pa.Array, limit: int
) -> Iterator:
    """Split a batch into balanced slices, each with a total size of at most `limit` excluding its last row."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64) + 1
    total = max(int(sizes.sum()), 1)
    starts = run_starts((np.cumsum(sizes) - sizes) * math.ceil(total / limit) // total)
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


class WordBlocks:
    """Tokenizes the `text` column of `docs` into stored blocks, lowercasing ASCII only. Null text has no words."""

    def __init__(
        self, workspace: Workspace, docs: DataFrame, block_bytes: int = BLOCK_BYTES
    ):
        def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(
                    _pack_block,
                    slices_by_size(batch, pc.binary_length(batch["text"]), block_bytes),
                )

        packed = docs.mapInArrow(pack_blocks, "n_words long, content binary")
        self._workspace = workspace
        self._blocks = workspace.store(
            packed.withColumn("block", monotonically_increasing_id())
        )
        n_blocks, n_words = self._blocks.agg(F.count("*"), F.sum("n_words")).first()
        self._regions = max(math.ceil(n_blocks / ASKERS_PER_SHARD), 1)
        n_shards = max(
            (n_words or 0) / KEYS_PER_SHARD,
            4 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        self._shards = math.ceil(n_shards / self._regions)

    def count(
        self, count_fn: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Aggregate counts across blocks. `count_fn` returns a block's sorted distinct keys and a count for each.

        Pass the result to `apply`. Summing its `n_counted` column gives the total of all counts, and summing
        `n_distinct` gives the number of keys with a positive count.
        """
        n_shards = self._shards

        def emit_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(batch["block"], batch["content"]):
                    yield _build_count_requests(
                        block_id, *count_fn(_unpack_block(content)), n_shards
                    )

        return self._answered(
            self._blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA),
            self._regions,
            n_shards,
        )

    def _answered(
        self, questions: DataFrame, n_regions: int, n_shards: int
    ) -> DataFrame:
        """Resolve count requests to corpus totals, partitioning requesters into `n_regions` of `n_shards` each."""
        if n_regions == 1:
            return self._workspace.store(
                questions.groupBy("shard").applyInArrow(
                    _aggregate_count_requests, _RESPONSE_SCHEMA
                )
            )

        n_parent_regions = math.ceil(n_regions / ASKERS_PER_SHARD)
        n_parent_shards = n_shards * math.ceil(n_regions / n_parent_regions)

        def forward_requests(requests: pa.Table) -> pa.Table:
            runs, counts = _added_up(requests)
            return pa.table(
                _build_count_requests(
                    requests["relay"][0], runs.keys, counts, n_parent_shards
                )
            )

        relay_id = pmod(xxhash64("asker"), lit(n_regions)) * n_shards + col("shard")
        by_relay = self._workspace.store(
            questions.withColumn("relay", relay_id)
        ).groupBy("relay")
        totals = self._answered(
            by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA),
            n_parent_regions,
            n_parent_shards,
        )
        return self._workspace.store(
            by_relay.cogroup(totals.groupBy("asker")).applyInArrow(
                _relay_count_responses, _RESPONSE_SCHEMA
            )
        )

    def apply(
        self,
        counts: Sequence[DataFrame],
        block_fn: Callable[[Block, list[np.ndarray]], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `block_fn` to each block and the corpus totals for its keys, with one array per entry in `counts`."""
        n_counts = len(counts)

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("shard")
            totals = [
                _unpack_counts(responses.filter(pc.field("tally") == n))
                for n in range(n_counts)
            ]
            return block_fn(_unpack_block(block["content"][0]), totals)

        tagged_counts = (df.withColumn("tally", lit(n)) for n, df in enumerate(counts))
        responses_by_block = reduce(DataFrame.union, tagged_counts).groupBy("asker")
        return (
            self._blocks.groupBy("block")
            .cogroup(responses_by_block)
            .applyInArrow(process_block, schema)
        )


def _pack_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"].fill_null("")))
    is_nonempty = pc.not_equal(word_lists.flatten(), "")
    lengths = np.bincount(
        pc.list_parent_indices(word_lists).filter(is_nonempty), minlength=len(docs)
    )
    encoded = word_lists.flatten().filter(is_nonempty).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashed_words = pa.DictionaryArray.from_arrays(encoded.indices, hashes)
    tokens = pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)], hashed_words)

    block = docs.drop_columns("text").append_column("tokens", tokens)
    content = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(content, block.schema, options=options) as stream:
        stream.write_batch(block)
    return pa.record_batch(
        {"n_words": [len(encoded)], "content": [content.getvalue().to_pybytes()]}
    )


def _unpack_block(content: pa.BinaryScalar) -> Block:
    stream = pa.ipc.open_stream(
        content.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    block = stream.read_next_batch()
    lengths = block["tokens"].value_lengths().to_numpy().astype(np.int64)
    tokens = block["tokens"].flatten().dictionary_decode().to_numpy()
    return Block(pa.table(block.drop_columns("tokens")), lengths, tokens)


def _build_count_requests(
    asker: pa.Scalar, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int64
    )
    starts = run_starts(shard_ids)
    bounds = np.r_[starts, len(keys)]
    return pa.record_batch(
        {
            "asker": pa.repeat(asker, len(starts)),
            "shard": shard_ids[starts],
            "keys": _pack_slices(keys, bounds),
            **_pack_counts(counts, bounds),
        }
    )


def _added_up(questions: pa.Table) -> tuple[KeyRuns, np.ndarray]:
    """Group the requested keys and return their runs with the summed count of each distinct key."""
    runs = KeyRuns(_unpack_slices(questions["keys"], np.uint64))
    return runs, runs.sums(_unpack_counts(questions))


def _aggregate_count_requests(questions: pa.Table) -> pa.Table:
    runs, totals = _added_up(questions)
    return _build_count_responses(
        questions, runs.spread(totals), totals.sum(), np.count_nonzero(totals)
    )


def _relay_count_responses(questions: pa.Table, received: pa.Table) -> pa.Table:
    runs, _ = _added_up(questions)
    totals = runs.spread(_unpack_counts(received.sort_by("shard")))
    return _build_count_responses(
        questions,
        totals,
        *(pc.sum(received[name]).as_py() for name in ("n_counted", "n_distinct")),
    )


def _build_count_responses(
    questions: pa.Table, totals: np.ndarray, n_counted: int, n_distinct: int
) -> pa.Table:
    bounds = np.r_[
        0,
        np.cumsum(
            pc.binary_length(questions["keys"]).to_numpy()
            // np.dtype(np.uint64).itemsize
        ),
    ]
    is_first_row = np.arange(len(questions)) == 0
    return pa.table(
        {
            "asker": questions["asker"],
            "shard": questions["shard"],
            **_pack_counts(totals, bounds),
            "n_counted": is_first_row * n_counted,
            "n_distinct": is_first_row * n_distinct,
        }
    )


def _pack_slices(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack array slices into binary values so that Spark can shuffle them without processing each element."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _unpack_slices(slices: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(slices.to_numpy()), kind)


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.BinaryArray]:
    overflow_indices = np.flatnonzero(counts >= _ESCAPE)
    return {
        "small": _pack_slices(np.minimum(counts, _ESCAPE).astype(np.uint8), bounds),
        "large": _pack_slices(
            counts[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, bounds),
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = _unpack_slices(table["small"], np.uint8).astype(np.int64)
    counts[counts == _ESCAPE] = _unpack_slices(table["large"], np.int64)
    return counts
