"""Tests that the transducer's shortest path matches the SentencePiece library's encoding."""

import random
import struct
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from rainlane.llm import jobs, words
from rainlane.llm.piece_model import (
    CONTROL,
    NORMAL,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    read_piece_model,
)
from rainlane.llm.pieces import decode_documents, encode_documents
from rainlane.llm.transducer import Transducer
from rainlane.operators.frames import create_literal_df
from tests.llm.corpus import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [*"aabbcd   \t\r\n▁é漢😀ﬁＡ́​　=-", "the", "ing", " " * 17, "<s>", "<0x41>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
    | st.text(max_size=20),
    max_size=12,
)


def serialize_model(pieces: list[tuple[str, float, int]], is_bpe: bool) -> bytes:
    """Serialize a synthetic SentencePiece model as a protocol buffer."""
    entries = [
        b"\x0a%c%s\x15%s\x18%c"
        % (len(text.encode()), text.encode(), struct.pack("<f", score), piece_type)
        for text, score, piece_type in [
            ("<unk>", 0, UNKNOWN),
            ("<s>", 0, CONTROL),
            *pieces,
        ]
    ]
    return b"".join(
        b"\x0a%c%s" % (len(entry), entry) for entry in entries
    ) + b"\x12\x02\x18%c" % (1 + is_bpe)


def random_model(is_bpe: bool, user_defined: tuple[str, ...] = ()) -> bytes:
    """Build a random model where pieces may span spaces, ``d`` is not a standalone piece, and BPE scores often tie."""
    rng = random.Random(3)
    ngrams = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("abcd▁", repeat=size)
    ]
    texts = [*"abc▁", *(text for text in ngrams if rng.random() < 1.3 / len(text))]
    learned = [
        (text, -rng.randint(1, 9) - rng.random() * (not is_bpe), NORMAL)
        for text in texts
    ]
    learned = [piece for piece in learned if piece[0] not in user_defined]
    return serialize_model(
        learned + [(text, 0, USER_DEFINED) for text in user_defined], is_bpe
    )


@pytest.fixture(
    scope="module",
    params=[
        "published",
        "tied merges",
        "unigram with rewrites",
        "own bpe",
        "own unigram",
    ],
)
def model(request) -> bytes:
    if request.param == "published":
        return Path(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)).read_bytes()
    if request.param == "tied merges":
        return random_model(is_bpe=True)
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    }
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc", **options
    ).serialized_model_proto()
    if request.param == "own bpe":
        # These user-defined pieces overlap with each other, the learned pieces and the normalization rules.
        return (
            random_model(
                True, ("ab", "abc", "ba", "▁d", "\n", "\r\n", "ﬁ", "the", "<0x41>")
            )
            + normalizer
        )
    return (
        random_model(
            False, ("\n", "ﬁ", "the", "ing") if request.param == "own unigram" else ()
        )
        + normalizer
    )


@pytest.fixture(scope="module")
def encoders(model):
    return Transducer(read_piece_model(model)), SentencePieceProcessor(
        model_proto=model
    )


def assert_same_ids(encoders, texts):
    transducer, processor = encoders
    ids, offsets = transducer(pa.array(texts, pa.string()))
    for (start, end), expected in zip(
        pairwise(offsets), map(processor.encode, texts), strict=True
    ):
        # Unigram paths that differ only in piece order have the same score.
        canonicalize = list if transducer._model.is_bpe else sorted
        assert canonicalize(ids[start:end].tolist()) == canonicalize(expected)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_encoding_matches_sentencepiece(encoders, texts):
    assert_same_ids(encoders, texts)


def test_word_cache_eviction_does_not_affect_encoding(encoders, monkeypatch):
    monkeypatch.setattr(words, "_MEMO_BYTES", 500)
    for seed in range(4):
        assert_same_ids(encoders, [generate_text(seed, 200)])


def test_decoding_matches_sentencepiece(spark, model, tmp_path):
    (path := tmp_path / "pieces.model").write_bytes(model)
    processor = SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    candidate_ids = [0, 1, processor.piece_to_id("▁")] * 40 + list(
        range(min(400, len(processor)))
    )
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(6)) for _ in range(400)]
    df = create_literal_df(
        spark,
        enumerate([*id_lists, None, [None, -1, 10**6]]),
        "doc_id bigint, ids array<int>",
    )
    expected = enumerate(
        processor.decode(ids) or "" for ids in [*id_lists, [], [0, 0, 0]]
    )
    assert_same_rows(decode_documents(df, str(path)), expected)


def test_job_encodes_full_documents(spark, any_corpus):
    processor = SentencePieceProcessor(
        model_file=jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    expected = [
        (doc_id, ids := processor.encode(text or ""), len(ids), "▁" not in (text or ""))
        for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text")
    ]
    assert_same_rows(jobs.document_pieces(spark, any_corpus), expected)


def test_encode_decode_round_trip(spark):
    texts = list(
        enumerate(["", "  two  blanks ", "\r\n\x00😀𝔘", generate_text(1, 500)])
    )
    path = jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, texts)), path
    )
    assert_same_rows(decode_documents(encoded_df, path), texts)


@pytest.mark.parametrize(
    "piece, reason",
    [(("a", 0, UNUSED), "unused"), (("a b", 0, USER_DEFINED), "mark a space")],
)
def test_rejects_unsupported_model(piece, reason):
    with pytest.raises(ValueError, match=reason):
        read_piece_model(serialize_model([piece], is_bpe=True))
