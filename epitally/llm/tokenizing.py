"""SentencePiece encoding and decoding, with large documents encoded in parallel by a max-plus scan.

A large document is split into chunks at fixed offsets, regardless of word boundaries. Each chunk yields a transfer
matrix of the best scores between its boundary states (see `lattice`). The matrices are multiplied in runs of
consecutive chunks. The products determine the states between runs, which in turn determine the states between chunks.
Each chunk is then backtraced independently. A text that fits in one chunk skips the scan and is encoded directly.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from epitally.llm.lattice import START, Chunk, Lattice, Matrix, best_states, product
from epitally.llm.ngrams import slices_by_size

_MATRIX_SCHEMA = (
    "array<struct<entering: array<int>, leaving: array<int>, score: double>>"
)
_POSITION_SCHEMA = "doc string NOT NULL, place long NOT NULL"
_STATES_SCHEMA = "entering array<int>, leaving array<int>"

# Limits on the data a task holds as Python objects: batch size (bytes of text or number of ids) and chunk count.
_MAX_BATCH_SIZE = 1 << 20
_MAX_BATCH_ROWS = 64


@dataclass(frozen=True)
class PieceTokenizer:
    """Tokenizer for a serialized unigram or BPE SentencePiece `model`. Ids match SentencePiece's for the full text.

    If several encodings tie under a unigram model, the tie may be broken differently for a large document.
    Otherwise, `chunk_chars` and `chunks_per_run` do not affect the result.
    """

    model: bytes = field(repr=False)
    chunk_chars: int = 16_384
    chunks_per_run: int = 256

    @classmethod
    def from_file(cls, name: str, directory: str | None = None, **kwargs) -> Self:
        """Load a model from `directory`, which defaults to TOKENIZER_DIR. Executors do not need the file."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes(), **kwargs
        )

    def encode(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Return `keep` and `token_ids` for every row, including duplicates. Null text gives null, empty text []."""
        texts = docs.select(struct(*keep).alias("kept"), col(text_column).alias("text"))
        is_large = coalesce(F.length("text") > self.chunk_chars, lit(False))
        encoded = self._encode_whole(texts.where(~is_large)).unionByName(
            self._encode_giants(texts.where(is_large))
        )
        return encoded.select("kept.*", "token_ids")

    def decode(
        self,
        encoded: DataFrame,
        ids_column: str = "token_ids",
        text_column: str = "text",
    ) -> DataFrame:
        """Add or replace `text_column`. A null array gives null; null or out-of-vocabulary ids decode as unknown.

        Text round-trips only as far as the model preserves it. SentencePiece treats a literal U+2581 as a space.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=self.model)
            for id_lists in batches:
                for sub_batch in slices_by_size(
                    id_lists, id_lists.value_lengths(), _MAX_BATCH_SIZE
                ):
                    yield _decode_batch(sub_batch, processor)

        return encoded.withColumn(
            text_column, arrow_udf(decode_batches, "string")(ids_column)
        )

    def _encode_whole(self, texts: DataFrame) -> DataFrame:
        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            processor = SentencePieceProcessor(model_proto=self.model)
            for batch in batches:
                for sub_batch in slices_by_size(
                    batch, pc.binary_length(batch["text"]), _MAX_BATCH_SIZE
                ):
                    ids = [
                        None if text is None else processor.encode(text)
                        for text in sub_batch["text"].to_pylist()
                    ]
                    yield sub_batch.drop_columns("text").append_column(
                        "token_ids", pa.array(ids, pa.list_(pa.int32()))
                    )

        schema = (
            texts.drop("text")
            .schema.toNullable()
            .add("token_ids", ArrayType(IntegerType()))
        )
        return texts.mapInArrow(encode_batches, schema)

    def _encode_giants(self, texts: DataFrame) -> DataFrame:
        """Encode in chunks, keyed by a 128-bit row hash that is stable across retries. The chunk shuffle is reused."""
        hash_parts = (
            F.hex(xxhash64(lit(salt), to_json("kept"), "text"))
            for salt in ("high", "low")
        )
        large_docs = texts.withColumn("doc", concat_ws(":", *hash_parts))
        split_fn = partial(_split_into_chunks, length=self.chunk_chars)
        chunks = self._per_row(
            large_docs.drop("kept"),
            split_fn,
            f"{_POSITION_SCHEMA}, window string, start int, end int",
        )
        chunks = chunks.dropDuplicates(["doc", "place"])
        transfer_fn = partial(_compute_transfer_matrix, run_length=self.chunks_per_run)
        matrices = self._per_row(
            chunks,
            transfer_fn,
            f"{_POSITION_SCHEMA}, run long NOT NULL, matrix {_MATRIX_SCHEMA}",
        )
        chunks_with_states = chunks.join(self._scan(matrices), ["doc", "place"])
        chunk_tokens = self._per_row(
            chunks_with_states, _backtrace, f"{_POSITION_SCHEMA}, ids array<int>"
        )
        token_ids = flatten(sort_array(collect_list(struct("place", "ids")))["ids"])
        encoded = chunk_tokens.groupBy("doc").agg(token_ids.alias("token_ids"))
        return encoded.join(large_docs, "doc").select("kept", "token_ids")

    def _scan(self, matrices: DataFrame) -> DataFrame:
        """Return each chunk's entry and exit states on the best path through its document."""
        sorted_parts = sort_array(collect_list(struct("place", "matrix"))).alias(
            "parts"
        )
        runs = matrices.groupBy("doc", "run").agg(sorted_parts)
        products = _flat_map(
            runs, _multiply_matrices, f"{_POSITION_SCHEMA}, matrix {_MATRIX_SCHEMA}"
        )
        run_states = _flat_map(
            products.groupBy("doc").agg(sorted_parts),
            _resolve_boundary_states,
            f"{_POSITION_SCHEMA}, {_STATES_SCHEMA}",
        )
        runs_with_states = runs.join(
            run_states.withColumnRenamed("place", "run"), ["doc", "run"]
        )
        return _flat_map(
            runs_with_states,
            _resolve_boundary_states,
            f"{_POSITION_SCHEMA}, {_STATES_SCHEMA}",
        )

    def _per_row(
        self,
        df: DataFrame,
        func: Callable[[dict, Lattice], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        """Like `_flat_map`, but also pass `func` the lattice, which is loaded lazily once per task."""
        lattice_cache = []

        def apply_with_lattice(row: dict) -> Iterable[tuple]:
            if not lattice_cache:
                lattice_cache.append(Lattice(self.model))
            return func(row, lattice_cache[0])

        return _flat_map(df, apply_with_lattice, schema)


def _decode_batch(
    id_lists: pa.ListArray, processor: SentencePieceProcessor
) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(processor)), ids, processor.unk_id())
    rows = np.split(
        ids, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())[:-1]
    )
    texts = pa.array(
        [processor.decode(row.tolist()) or "" for row in rows], pa.string()
    )
    return pc.if_else(id_lists.is_valid(), texts, None)


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over `df`. Intended for large rows, where the per-row overhead is negligible."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def flat_map(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_struct_array()
            for result in func(row.as_py())
        )
        for result_batch in batched(results, _MAX_BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(result_batch, struct_type))

    return df.mapInArrow(flat_map, schema)


def _split_into_chunks(row: dict, lattice: Lattice, length: int) -> list[tuple]:
    return [
        (row["doc"], index, *chunk)
        for index, chunk in enumerate(lattice.chunks(row["text"], length))
    ]


def _compute_transfer_matrix(
    row: dict, lattice: Lattice, run_length: int
) -> list[tuple]:
    return [
        (
            row["doc"],
            row["place"],
            row["place"] // run_length,
            _matrix_to_entries(lattice.transfer(_row_to_chunk(row))),
        )
    ]


def _multiply_matrices(row: dict) -> list[tuple]:
    return [
        (
            row["doc"],
            row["run"],
            _matrix_to_entries(reduce(product, _row_to_matrices(row))),
        )
    ]


def _resolve_boundary_states(row: dict) -> list[tuple]:
    """Return the entry and exit states of each part of a document, or of a run whose boundary states are known."""
    endpoints = (
        (tuple(row["entering"]), tuple(row["leaving"]))
        if "entering" in row
        else (START, None)
    )
    states = best_states(_row_to_matrices(row), *endpoints)
    return [
        (row["doc"], part["place"], *state_pair)
        for part, *state_pair in zip(row["parts"], states, states[1:])
    ]


def _backtrace(row: dict, lattice: Lattice) -> list[tuple]:
    return [
        (
            row["doc"],
            row["place"],
            lattice.backtrace(_row_to_chunk(row), row["entering"], row["leaving"]),
        )
    ]


def _row_to_chunk(row: dict) -> Chunk:
    return Chunk(row["window"], row["start"], row["end"])


def _matrix_to_entries(matrix: Matrix) -> list[tuple]:
    return [(*states, score) for states, score in matrix.items()]


def _row_to_matrices(row: dict) -> list[Matrix]:
    return [
        {
            (tuple(entry["entering"]), tuple(entry["leaving"])): entry["score"]
            for entry in part["matrix"]
        }
        for part in row["parts"]
    ]
