import random
import struct
from itertools import product as combinations_of

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from epitally.llm.lattice import START, Lattice, best_states, product
from epitally.llm.queries import TOKENIZER_FILE
from epitally.llm.tokenizing import PieceTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer.from_file(TOKENIZER_FILE, chunk_chars=97, chunks_per_run=5)


@pytest.fixture(scope="module")
def bpe(tokenizer):
    return Lattice(tokenizer.model), SentencePieceProcessor(model_proto=tokenizer.model)


@pytest.fixture(scope="module")
def unigram():
    """Build a hand-serialized unigram model with random scores for pieces made of a, b and the whitespace marker."""

    def serialize_piece(text, score, piece_type):
        text_bytes = text.encode()
        fields = (
            b"\x0a"
            + bytes([len(text_bytes)])
            + text_bytes
            + b"\x15"
            + struct.pack("<f", score)
            + b"\x18"
            + piece_type
        )
        return b"\x0a" + bytes([len(fields)]) + fields

    rng = random.Random(10)
    pieces = [
        "".join(chars)
        for n in range(1, 5)
        for chars in combinations_of("ab▁", repeat=n)
        if n == 1 or rng.random() < 0.6
    ]
    model = serialize_piece("<unk>", 0, b"\x02") + b"".join(
        serialize_piece(piece, -rng.uniform(1, 9), b"\x01") for piece in pieces
    )
    return Lattice(model), SentencePieceProcessor(model_proto=model)


def encode_in_chunks(lattice, text, length):
    chunks = lattice.chunks(text, length)
    states = best_states([lattice.transfer(chunk) for chunk in chunks], START)
    return [
        token
        for chunk_and_states in zip(chunks, states, states[1:])
        for token in lattice.backtrace(*chunk_and_states)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"ae \n=7é𒀀", "in", "tion", "ther", " " * 9, "-" * 11]),
        max_size=25,
    ),
    st.integers(1, 30),
)
def test_chunked_bpe_encoding_matches_sentencepiece(bpe, fragments, length):
    lattice, processor = bpe
    assert encode_in_chunks(lattice, "".join(fragments), length) == processor.encode(
        "".join(fragments)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("aabb z", max_size=60), st.integers(1, 12))
def test_chunked_unigram_encoding_has_optimal_score(unigram, text, length):
    lattice, processor = unigram
    actual_ids = encode_in_chunks(lattice, text, length)
    expected_ids = processor.encode(text)
    assert processor.decode(actual_ids) == processor.decode(expected_ids)
    assert sum(map(processor.get_score, actual_ids)) == pytest.approx(
        sum(map(processor.get_score, expected_ids))
    )


def test_transfer_matrix_product_is_associative(unigram):
    lattice, _ = unigram
    first, second, third = map(lattice.transfer, lattice.chunks("abbabaababbbaabab", 6))
    assert len(second) > 1
    assert product(product(first, second), third) == pytest.approx(
        product(first, product(second, third))
    )


def test_documents_of_any_size_match_sentencepiece_ids_and_round_trip(
    spark, tokenizer, bpe
):
    rng = random.Random(11)
    unspaced_text = generate_prose(rng, 300).replace(" ", "").replace(".", "")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 3000),
        unspaced_text,
        "a" * 1001,
        " " * 300,
        "😀𒀀漢" * 200,
        "x" * 97,
        "x" * 98,
    ]
    rows = [*enumerate(texts), (None, texts[7]), (8, texts[8]), (8, texts[9])]
    decoded_df = tokenizer.decode(tokenizer.encode(documents(spark, rows)))
    expected = [
        (n, None if text is None else bpe[1].encode(text), text) for n, text in rows
    ]
    assert sorted(map(repr, map(tuple, decoded_df.collect()))) == sorted(
        map(repr, expected)
    )


def test_out_of_vocabulary_ids_decode_as_unknown(spark, tokenizer, bpe):
    decoded_df = tokenizer.decode(
        spark.createDataFrame([([None, -1, 10**6],)], "token_ids array<int>")
    )
    assert_same_rows(decoded_df.select("text"), [(bpe[1].decode([0, 0, 0]),)])


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []
