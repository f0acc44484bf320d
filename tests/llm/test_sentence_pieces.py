"""Test that the transducer's token IDs match the SentencePiece library and decode back to the text."""

from __future__ import annotations

import os
import struct
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from covisit.llm.normaliser import Normaliser
from covisit.llm.piece_model import PieceModel
from covisit.llm.queries import PIECE_MODEL_FILE
from covisit.llm.sentence_pieces import decode, decode_ids, encode
from covisit.llm.transducer import Transducer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df

PLAIN_FRAGMENTS = [*"ab.-=\n\r▁ 梦é", "the", "ing", " " * 7, "====", "<s>"]
# Characters that a character map composes, expands, lowercases, drops or replaces with spaces.
NORMALIZATION_FRAGMENTS = [
    *"e\u0301\u0323\u1100\u1161\u11a8ｶﾞﬁ½¨AＴ\x00\x01\t\u3000\u200b▁ "
]
TEXTS = st.text() | st.one_of(
    st.lists(st.sampled_from(parts)).map("".join)
    for parts in (PLAIN_FRAGMENTS, PLAIN_FRAGMENTS + NORMALIZATION_FRAGMENTS)
)

# Serialized NormalizerSpec protobuf fields: add_dummy_prefix=false and remove_extra_whitespaces=true.
WITHOUT_DUMMY_PREFIX = b"\x18\x00"
SQUEEZING_SPACES = b"\x20\x01"


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([128 + value % 128]) + encode_varint(value // 128)
    )


def encode_field(field_number: int, payload: bytes) -> bytes:
    return encode_varint(8 * field_number + 2) + encode_varint(len(payload)) + payload


def character_map(**rules: str) -> bytes:
    return encode_field(
        3,
        SentencePieceNormalizer(**rules).serialized_normalizer_spec()
        + b"\x18\x01\x20\x00\x28\x01",
    )


def build_unigram_model(byte_fallback: bool = True) -> bytes:
    """Build a serialized unigram model with synthetic pieces and scores."""
    rng = Random(0)
    words = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abt", repeat=size)
    ]
    pieces = [
        ("<unk>", 2),
        *((f"<0x{byte:02X}>", 6) for byte in range(256 * byte_fallback)),
    ]
    pieces += [
        (text, 1) for text in ["▁", "ing", *words, *(f"▁{word}" for word in words)]
    ]
    serialized_pieces = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<fBB", -rng.randint(64, 640) / 64, 24, piece_type),
        )
        for text, piece_type in pieces
    )
    enable_byte_fallback = b"\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return (
        b"".join(serialized_pieces)
        + encode_field(2, enable_byte_fallback * byte_fallback)
        + encode_field(3, preserve_whitespace)
    )


@pytest.fixture(scope="module")
def bpe_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE).read_bytes()


VARIANTS = {
    "BPE": lambda bpe: bpe,
    "BPE without a dummy prefix": lambda bpe: bpe
    + encode_field(3, WITHOUT_DUMMY_PREFIX),
    "BPE that only squeezes spaces": lambda bpe: bpe
    + encode_field(3, WITHOUT_DUMMY_PREFIX + SQUEEZING_SPACES),
    "BPE with NFKC and case folding": lambda bpe: bpe
    + character_map(rule_name="nmt_nfkc_cf"),
    "unigram": lambda _: build_unigram_model(),
    "unigram with NFKC, squeezing and no byte fallback": lambda _: (
        build_unigram_model(byte_fallback=False)
        + character_map(rule_name="nmt_nfkc")
        + encode_field(3, SQUEEZING_SPACES)
    ),
}


@pytest.fixture(scope="module", params=VARIANTS)
def model_file(request, bpe_file) -> bytes:
    return VARIANTS[request.param](bpe_file)


@pytest.fixture(scope="module")
def both(model_file) -> tuple[Transducer, SentencePieceProcessor]:
    return Transducer(PieceModel.parse(model_file)), SentencePieceProcessor(
        model_proto=model_file
    )


@settings(max_examples=400, deadline=None, database=None)
@given(text=TEXTS)
def test_shortest_path_encoding_matches_sentencepiece(both, text):
    transducer, processor = both
    assert transducer.encode(text).tolist() == processor.encode(text)


def test_dataframe_encode_decode_round_trip(spark, bpe_file, any_limits):
    model = PieceModel.parse(bpe_file)
    processor = SentencePieceProcessor(model_proto=bpe_file)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "  two spaces at each end  "),
        (2, generate_text(Random(0), 3000, "ru")),
        (3, "a ▁ mark"),
    ]
    encoded_df = encode(documents(spark, rows), model).withColumnRenamed(
        "text", "original"
    )
    results = decode(encoded_df, model).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.token_ids == processor.encode(
            row.original or ""
        ) and row.n_tokens == len(row.token_ids)
        assert row.text == (row.original or "").replace("▁", " ")
        assert row.round_trip == (row.doc_id != 3)


def test_decoding_random_ids_matches_sentencepiece(spark, bpe_file):
    model = PieceModel.parse(bpe_file)
    processor = SentencePieceProcessor(model_proto=bpe_file)
    rng = Random(0)
    candidate_ids = [0, 1, 2, model.ids["▁"], model.ids["▁the"], model.ids["ing"]]
    candidate_ids += [model.byte_ids[byte] for byte in " é梦".encode()]
    rows = [(rng.choices(candidate_ids, k=rng.randrange(6)),) for _ in range(600)]
    for ids, text in decode(
        create_df(spark, "token_ids array<int>", rows), model
    ).collect():
        assert text == processor.decode(ids), ids


def test_decode_skips_null_and_out_of_range_ids(spark, bpe_file):
    model = PieceModel.parse(bpe_file)
    ids_df = create_df(
        spark,
        "token_ids array<bigint>",
        [(None,), ([],), ([-1, None, model.ids["▁the"], 2**40],)],
    )
    assert [row.text for row in decode(ids_df, model).collect()] == [None, "", "the"]


def test_decoding_leading_spaces_matches_sentencepiece_for_all_normalizers(model_file):
    model = PieceModel.parse(model_file)
    processor = SentencePieceProcessor(model_proto=model_file)
    candidate_ids = {
        processor.piece_to_id(piece)
        for piece in ["<unk>", "<s>", "▁", "▁▁", "▁a", "ing", "<0x20>"]
    }
    sequences = [
        list(ids) for size in range(4) for ids in product(candidate_ids, repeat=size)
    ]
    assert decode_ids(pa.array(sequences, pa.list_(pa.int32())), model) == [
        processor.decode(ids) for ids in sequences
    ]


def test_encode_normalizes_text_on_executors(spark, bpe_file):
    model_proto = (
        bpe_file
        + character_map(rule_name="nmt_nfkc")
        + encode_field(3, SQUEEZING_SPACES)
    )
    processor = SentencePieceProcessor(model_proto=model_proto)
    rows = [*EDGE_CASE_ROWS, (1, " ﬁne  cafe\u0301 " * 5000)]
    for row in encode(documents(spark, rows), PieceModel.parse(model_proto)).collect():
        assert row.token_ids == processor.encode(row.text or "")
        assert row.round_trip == (processor.decode(row.token_ids) == (row.text or ""))


def test_normalizer_applies_longest_match_across_word_boundaries(bpe_file, tmp_path):
    (rules_path := tmp_path / "rules.tsv").write_text("61\t78\n61 20 62\t79 20 20 7A\n")
    model = PieceModel.parse(
        bpe_file
        + character_map(rule_tsv=str(rules_path))
        + encode_field(3, SQUEEZING_SPACES)
    )
    assert Normaliser(model)("  a b  a c a ") == " y  z x c x"


def test_rejects_model_with_user_defined_pieces(bpe_file):
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(
            bpe_file + encode_field(1, encode_field(1, b"<mask>") + b"\x18\x04")
        )
