"""Tests that compare encoding and decoding with SentencePiece, and the prefix encoder with naive BPE merging."""

import hashlib
import os
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm.jobs import token_digests
from chartlake.llm.prefix_table import BoundedCache, PrefixEncoder
from chartlake.llm.settings import (
    PIECE_MODEL_FILE,
    TOKENIZER_DIR_ENV_VAR,
    load_piece_model,
)
from chartlake.runtime import create_small_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, load, collect_rows


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


def merged(text: str, scores: dict[str, int]) -> list[str]:
    symbols = list(text)
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in scores
    ]:
        _, index = min(merges)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("ab"),
)
def test_prefix_encoder_matches_naive_bpe_with_tied_and_unreachable_pieces(
    scores, text
):
    encoder = PrefixEncoder(scores)
    assert encoder.tokens(text) == merged(text, scores)
    assert encoder.last_tokens(text) == [
        merged(text[: end + 1], scores)[-1] for end in range(len(text))
    ]


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("   the-=▁\n")),
        min_size=1,
    )
)
def test_encoding_matches_sentencepiece_on_arbitrary_text(model, library, texts):
    assert model.encode_batch(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoding_matches_sentencepiece_on_random_pieces_and_repeated_spaces(
    model, library
):
    rng = Random(1)
    texts = [
        "".join(library.id_to_piece(rng.choices(range(len(library)), k=12)))
        for _ in range(5000)
    ]
    texts += [f"a{' ' * n_spaces}b" for n_spaces in range(70)]
    assert model.encode_batch(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoding_matches_sentencepiece_on_control_ids_and_invalid_bytes(
    model, library
):
    rng = Random(2)
    ids = [
        0,
        1,
        2,
        35,
        131,
        132,
        153,
        155,
        162,
        172,
        198,
        229,
        243,
        259,
        272,
        300,
        28705,
    ]
    sequences = [rng.choices(ids, k=rng.randint(1, 8)) for _ in range(5000)]
    assert model.decode_batch(
        pa.array(sequences, pa.list_(pa.int32()))
    ) == library.decode(sequences)


def test_round_trip_matches_sentencepiece_on_edge_case_duplicate_and_long_texts(
    spark, model, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(1, 400_000),
        "a" * 100_001,
        " " * 5000,
    ]
    encoded = model.encode(
        with_conflicting_columns(documents(spark, texts), "ids decoded"), add_start=True
    )
    expected = library.encode(
        [text or "" for text in texts], add_bos=True, add_eos=True
    )
    rows = sorted(
        collect_rows(model.decode(encoded).select("doc_id", "ids", "decoded"))
    )
    assert [row[1:] for row in rows] == list(zip(expected, library.decode(expected)))


def test_decoding_handles_null_and_empty_ids(spark, model):
    sequences = create_small_table(
        spark, [(None,), ([],), ([None, 272],)], "ids array<bigint>"
    )
    assert_same_rows(
        model.decode(sequences).select("decoded"), [("",), ("",), ("the",)]
    )


def test_token_digests_match_sentencepiece_on_sample_corpus(spark, sample_dir, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_eos=True)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )

    expected = [
        (row.doc_id, *compute_digests(row.text))
        for row in load(sample_dir, "documents")
    ]
    assert_same_rows(token_digests(spark, sample_dir), expected)


def test_bounded_cache_stays_within_capacity():
    cache = BoundedCache(len, capacity=3)
    assert [cache["a" * length] for length in range(10)] == list(range(10)) and len(
        cache
    ) <= 3
    assert [cache["a" * length] for length in (100, 200)] == [100, 200] and len(
        cache
    ) == 1
