import codecs
import hashlib
import os
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from broadsheet.llm import piece_model, pieces, queries
from tests import feed
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.plans import get_initial_plan

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=piece_model.get_default_model_path()
)
MODEL = piece_model.read_model()
ENCODER = pieces.Encoder(MODEL)
DECODER = pieces.Decoder(MODEL)
ALIGNER = pieces.Aligner(MODEL)

TEXT_FRAGMENTS = [
    *" ▁\n\t\0é😀語=-.0�",
    "  ",
    " " * 15,
    "the",
    "ing",
    "aa",
    "<s>",
    "<unk>",
    "<0x41>",
    "====",
    "ст",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS)
    | st.sampled_from(sorted(MODEL.ids))
    | st.text(max_size=3),
    max_size=20,
)
IDS = (
    st.integers(0, 31_999)
    | st.integers(0, 262)
    | st.sampled_from([1, 2, 35, 198, 172, 28705])
)


def encode(texts: list[str], encoder: pieces.Encoder = ENCODER) -> list[list[int]]:
    return encoder.encode(pa.array(texts, pa.string())).to_pylist()


@settings(deadline=None, database=None, max_examples=1_000)
@given(TEXTS.map("".join))
def test_encode_matches_sentencepiece(text):
    assert encode([text]) == [REFERENCE_TOKENIZER.encode(text)]


def test_tied_merges_and_single_pieces_match_sentencepiece():
    texts = [
        char * count + suffix
        for char in " =-a"
        for count in range(70)
        for suffix in ("", "x")
    ] + list(MODEL.ids)
    assert encode(texts) == REFERENCE_TOKENIZER.encode(texts)


def test_prefix_table_stores_last_piece_of_each_prefix():
    word = "internationalisations"
    expected = [
        REFERENCE_TOKENIZER.encode(word[:size], out_type=str)[-1].replace("▁", " ")
        for size in range(1, len(word) + 1)
    ]
    assert ENCODER.prefix_table(" " + word)[2:] == expected


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(IDS, max_size=8))
def test_decode_matches_sentencepiece(ids):
    assert DECODER.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids)
    ]


def encode_proto_field(field_number: int, value: bytes) -> bytes:
    return bytes([field_number * 8 + 2, len(value)]) + value


def make_model_bytes(scores: dict[str, float], model_type: int = 2) -> bytes:
    """Serialize a synthetic SentencePiece model with byte fallback that neither adds nor strips spaces."""
    vocab = [("<unk>", 0, 2), *((f"<0x{value:02X}>", 0, 6) for value in range(256))]
    vocab += [(piece, score, 1) for piece, score in scores.items()]
    encoded = (
        encode_proto_field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([24, piece_type])
        for piece, score, piece_type in vocab
    )
    trainer_spec = bytes([24, model_type, 0x98, 2, 1])
    normalizer_spec = bytes([24, 0, 32, 0])
    return (
        b"".join(encode_proto_field(1, piece) for piece in encoded)
        + encode_proto_field(2, trainer_spec)
        + encode_proto_field(3, normalizer_spec)
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4),
        st.integers(-3, 0),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.text("ab c", max_size=20), max_size=10),
)
def test_vocabularies_with_ties_gaps_and_cross_word_pieces(
    tmp_path_factory, scores, texts
):
    path = tmp_path_factory.mktemp("model") / "made_up.model"
    path.write_bytes(make_model_bytes(scores))
    encoder = pieces.Encoder(piece_model.read_model(str(path)))
    reference = SentencePieceProcessor(model_file=str(path))
    assert encode(texts, encoder) == [reference.encode(text) for text in texts]


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "unigram.model").write_bytes(make_model_bytes({"a": 0}, model_type=1))
    with pytest.raises(ValueError, match="does not merge pairs"):
        piece_model.read_model(str(tmp_path / "unigram.model"))


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 8)
    monkeypatch.setattr(pieces, "REMEMBERED_PAIRS", 8)
    text = make_edge_case_rows()[-1][1]
    encoder = pieces.Encoder(MODEL)
    assert (
        encode([text], encoder)
        == encode([text], encoder)
        == [REFERENCE_TOKENIZER.encode(text)]
    )


def expected_round_trip(doc_id: int | None, text: str | None) -> tuple:
    ids = REFERENCE_TOKENIZER.encode(text or "")
    hash_inputs = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
    return (
        doc_id,
        len(ids),
        *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_round_trip_query_matches_sentencepiece(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted_rows(queries.piece_round_trip(spark, str(tmp_path))) == sorted_rows(
        [expected_round_trip(*row) for row in rows]
    )


def test_corpus_is_encoded_once_without_shuffle(spark, sample_dir):
    rows = pq.read_table(
        os.path.join(sample_dir, "documents.parquet"), columns=["doc_id", "text"]
    ).to_pylist()
    result_df = queries.piece_round_trip(spark, sample_dir)
    assert (
        "Exchange" not in get_initial_plan(result_df)
        and get_initial_plan(result_df).count("MapInArrow") == 1
    )
    assert sorted_rows(result_df) == sorted_rows(
        [expected_round_trip(**row) for row in rows]
    )


def test_decode_handles_null_out_of_range_and_control_ids(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [None, 264]),
        (4, [-1, 32_000, 2**31 - 1]),
        (5, [1, 264, 2]),
    ]
    actual = collect_rows(
        pieces.decode_documents(
            feed.make_df(spark, "doc_id long, ids array<int>", rows)
        ).select("text")
    )
    assert actual == [("",), ("",), ("� a",), ("�" * 3,), ("a",)]


def reference_end_offsets(text: str) -> list[int]:
    """Return each SentencePiece token's end offset in fully decoded characters, excluding the added leading space."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    char_offset = -1
    ends = []
    for token_id in REFERENCE_TOKENIZER.encode(text):
        piece = REFERENCE_TOKENIZER.id_to_piece(token_id)
        char_offset += len(
            decoder.decode(
                bytes.fromhex(piece[3:5])
                if REFERENCE_TOKENIZER.is_byte(token_id)
                else piece.encode()
            )
        )
        ends.append(char_offset)
    return ends


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TEXTS.map("".join), max_size=3))
def test_end_offsets_match_sentencepiece_boundaries(texts):
    actual = ALIGNER.ends(ENCODER.encode(pa.array(texts, pa.string()))).to_pylist()
    assert actual == [reference_end_offsets(text) for text in texts]
    assert [max(ends, default=0) for ends in actual] == [len(text) for text in texts]


def test_offsets_for_edge_case_documents_and_ids(spark):
    result_df = pieces.with_offsets(
        pieces.encode_documents(make_documents_df(spark, make_edge_case_rows()))
    ).select("doc_id", "ends")
    assert sorted_rows(result_df) == sorted_rows(
        [
            (doc_id, reference_end_offsets(text or ""))
            for doc_id, text in make_edge_case_rows()
        ]
    )
    edge_case_df = feed.make_df(
        spark,
        "ends long, ids array<int>",
        [(1, None), (2, []), (3, [1, 264, None, 32_000, 2])],
    )
    assert collect_rows(pieces.with_offsets(edge_case_df).select("ends")) == [
        ([],),
        ([],),
        ([0, 1, 2, 3, 3],),
    ]
