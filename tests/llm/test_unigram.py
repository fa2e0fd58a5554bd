import math
import os
import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, to_multiset, create_documents_df
from tests.support import plan, read_table_rows
from tillroll.llm import queries
from tillroll.llm.double_array import DoubleArrayTrie
from tillroll.llm.unigram import UnigramTokenizer, decode, encode
from tillroll.llm.vocabularies import PIECE_MODEL, load_piece_tokenizer

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]


@pytest.fixture(scope="module")
def tokenizer():
    return load_piece_tokenizer()


def build_small_tokenizer(**scores):
    pieces = ["<s>", *BYTE_PIECES, *(piece.replace("_", "▁") for piece in scores)]
    return pieces, UnigramTokenizer(pieces, [None] * 257 + list(scores.values()))


def build_unigram_model(pieces: list[tuple[str, float, int]]) -> bytes:
    """Serialise a SentencePiece Unigram model with byte fallback and no normalisation."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    encoded_pieces = b"".join(
        encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )
        for piece, score, piece_type in pieces
    )
    trainer_spec = b"\x18\x01\x98\x02\x01"
    normaliser_spec = encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    return (
        encoded_pieces
        + encode_field(2, trainer_spec)
        + encode_field(3, normaliser_spec)
    )


@given(
    st.sets(
        st.binary(min_size=1, max_size=3) | st.text("ab", min_size=1).map(str.encode)
    )
)
def test_trie_matches_brute_force_search(keys):
    keys = sorted(keys)
    text = b"".join(keys)
    trie = DoubleArrayTrie({key: key_id for key_id, key in enumerate(keys)})
    starts = np.arange(len(text))
    matches = trie.matches(
        np.frombuffer(text, np.uint8), starts, np.full(len(text), len(text))
    )
    expected = [
        (i, n) for i in starts for n, key in enumerate(keys) if text.startswith(key, i)
    ]
    assert list(zip(*matches)) == expected


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab_", min_size=2, max_size=4), st.floats(-9, -1), max_size=12
    ),
    st.lists(st.text("ab ", min_size=1, max_size=9), max_size=4),
)
def test_finds_highest_scoring_segmentation(multichar_scores, texts):
    scores = {"a": -3.0, "b": -4.0, "_": -2.0} | multichar_scores
    pieces, tokenizer = build_small_tokenizer(**scores)

    def compute_best_score(text):
        candidate_scores = [
            s + compute_best_score(text[len(p) :])
            for p, s in scores.items()
            if text.startswith(p)
        ]
        return max(candidate_scores, default=0.0)

    for text, token_ids in zip(
        texts, tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    ):
        tokens = [pieces[i].replace("▁", "_") for i in token_ids]
        assert "".join(tokens) == f" {text}".replace(" ", "_")
        assert math.isclose(
            sum(map(scores.get, tokens)), compute_best_score("".join(tokens))
        )


def test_prefers_optimal_over_greedy_segmentation_and_uses_byte_fallback():
    pieces, tokenizer = build_small_tokenizer(
        _=-5.0, _ab=-3.0, _a=-1.0, bc=-1.0, c=-3.0
    )
    token_ids = tokenizer.encode(pa.array(["abc é▁"]))[0].as_py()
    expected = "▁a bc ▁ <0xC3> <0xA9> <0xE2> <0x96> <0x81>"
    assert [pieces[i] for i in token_ids] == expected.split()
    edge_case_ids = pa.array(
        [[0, *token_ids], None, [], [None, -1, 10**6], [1 + 0xFF]], pa.list_(pa.int32())
    )
    assert tokenizer.decode(edge_case_ids).to_pylist() == ["abc é▁", "", "", "", "�"]


def test_token_ids_match_sentencepiece_on_unigram_model(tmp_path, small_data):
    source_path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    source_model = sentencepiece.SentencePieceProcessor(model_file=source_path)
    rng = random.Random(0)
    piece_types = [2, 3, 3, *[6] * 256, *[1] * (source_model.get_piece_size() - 259)]
    # The synthetic scores are multiples of 1/16, so sums are exact and even ties must match.
    pieces = [
        (source_model.id_to_piece(i), -rng.randint(64, 200) / 16, t)
        for i, t in enumerate(piece_types)
    ]
    (model_path := tmp_path / "unigram.model").write_bytes(build_unigram_model(pieces))
    texts = [row["text"] for row in read_table_rows(small_data, "documents")] + [
        "  𝔘 a\n\tb  ",
        "",
    ]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(model_path)).encode(
        texts
    )
    assert (
        UnigramTokenizer.from_model(str(model_path)).encode(pa.array(texts)).to_pylist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.text()))
def test_round_trip_preserves_arbitrary_text(tokenizer, texts):
    assert (
        tokenizer.decode(tokenizer.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_spark_round_trip_handles_edge_case_rows(spark, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "=" * 70_000),
        (2, "many words, " * 300_000),
        (3, "<s> </s>"),
    ]
    passthrough_columns = ["doc_id", "a.b", "n_tokens"]
    encoded_df = encode(
        create_documents_df(spark, rows), tokenizer, passthrough_columns
    )
    assert encoded_df.columns == ["doc_id", "a.b", "token_ids", "n_tokens"]
    assert to_multiset(decode(encoded_df, tokenizer)) == Counter(
        (i, text or "") for i, text in rows
    )
    assert (
        decode(encode(create_documents_df(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_query_encodes_every_document_without_shuffle(spark, medium_data):
    result_df = queries.sentencepiece_encoding(spark, medium_data)
    assert "Exchange" not in plan(result_df)
    actual = to_multiset(
        result_df.selectExpr("doc_id", "round_trip AND n_tokens = size(token_ids)")
    )
    assert actual == Counter(
        (d["doc_id"], True) for d in read_table_rows(medium_data, "documents")
    )
