import base64
import random
import sys
from itertools import pairwise

import pytest
import regex
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unhex

from marketlake.llm.bpe import Vocabulary, decode_ids, encode_texts, merge_byte_pairs
from marketlake.llm.pair_table import PairTable
from marketlake.llm.pretokenize import BLANK, DIGIT, LETTER, Splitter
from marketlake.llm.queries import BPE_RANKS, bpe_round_trip
from marketlake.llm.tables import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    get_executed_plan,
    sha256,
    read_stored_rows,
    with_colliding_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TRICKY_TEXTS = strategies.lists(
    strategies.text("''' \n\t\x00\x1c\x85\u00a0strevmldSé٣7½.!😀\u0301", max_size=25)
)


def build_tiktoken_encoding(name: str = BPE_RANKS) -> tiktoken.Encoding:
    with open(get_tokenizer_path(name), "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding():
    return build_tiktoken_encoding()


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(get_tokenizer_path(BPE_RANKS))


@pytest.fixture(scope="module")
def splitter():
    return Splitter.build()


@settings(max_examples=1500, deadline=None, database=None)
@given(TRICKY_TEXTS)
def test_splitter_matches_pretokenizer_regex(splitter, texts):
    encoded = [text.encode() for text in texts]
    pieces = [
        b"".join(encoded)[start:end].decode()
        for start, end in pairwise(splitter.piece_bounds(encoded))
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@pytest.mark.parametrize(
    ("kind", "pattern"), [(LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (BLANK, r"\s")]
)
def test_code_point_classes_match_tiktoken(splitter, kind, pattern):
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    byte_ranks = {bytes([code]): code for code in range(256)}
    reference = tiktoken.Encoding(
        "picker", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    expected = reference.decode(reference.encode_ordinary(all_chars))
    assert (splitter.classes == kind).nonzero()[0].tolist() == list(map(ord, expected))


def test_equal_rank_pairs_merge_left_to_right(encoding, vocabulary):
    ranks = vocabulary.ranks()
    for piece in (
        unit * repeats
        for unit in ("a", "ab", "=", "é", "the")
        for repeats in (*range(1, 40), 3001)
    ):
        assert merge_byte_pairs(piece.encode(), ranks) == encoding.encode_ordinary(
            piece
        )


@pytest.mark.parametrize("name", [BPE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name):
    rows = [*EDGE_CASE_ROWS, (10, "<|endoftext|> they'll've   gone\n\n")]
    vocabulary = Vocabulary.read(get_tokenizer_path(name))
    encoding = build_tiktoken_encoding(name)
    encoded = encode_texts(
        with_colliding_columns(make_documents_df(spark, rows)), vocabulary, decode=True
    )
    result = encoded.select(
        "doc_id", "ids", F.hex("decoded"), F.hex(decode_ids("ids", vocabulary))
    )
    rows_with_hex = [
        (doc_id, text or "", (text or "").encode().hex().upper())
        for doc_id, text in rows
    ]
    assert sort_rows(result) == sort_rows(
        (doc_id, encoding.encode_ordinary(text), text_hex, text_hex)
        for doc_id, text, text_hex in rows_with_hex
    )


def test_offsets_match_token_byte_positions(spark, encoding, vocabulary):
    texts = ["naïve café 😀 ok", "", "second text"]
    for row in encode_texts(
        make_documents_df(spark, enumerate(texts)).coalesce(1), vocabulary
    ).collect():
        text_bytes = texts[row.doc_id].encode()
        tokens = [
            text_bytes[start:end]
            for start, end in pairwise([*row.offsets, len(text_bytes)])
        ]
        assert tokens == encoding.decode_tokens_bytes(row.ids)


def test_round_trip_preserves_invalid_utf8(spark, vocabulary):
    # Deliberately malformed UTF-8: an invalid byte and a truncated multi-byte sequence.
    docs = spark.range(1).select(
        col("id").alias("doc_id"),
        unhex(lit("61FF20C3A9E282")).cast("string").alias("text"),
    )
    assert (
        bytes(encode_texts(docs, vocabulary, decode=True).first().decoded).hex()
        == "61ff20c3a9e282"
    )


def test_decode_skips_nulls_and_rejects_unknown_ids(spark, vocabulary):
    def decode(ids_expr: str) -> bytes:
        return bytes(
            spark.range(1)
            .select(decode_ids(expr(ids_expr).cast("array<int>"), vocabulary))
            .first()[0]
        )

    assert (decode("null"), decode("array(64, null, 65)")) == (b"", b"ab")
    with pytest.raises(PythonException, match="outside the vocabulary"):
        decode("array(50256)")


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_texts(make_documents_df(spark, []), vocabulary).collect() == []


def test_round_trip_computes_digests_in_one_pass_without_shuffle(
    spark, data_dir, encoding
):
    input_dir = f"{data_dir}/sf0.001"
    encoded = [
        (*row, encoding.encode_ordinary(row[1]))
        for row in read_stored_rows(input_dir, "documents", "doc_id", "text")
    ]
    result = bpe_round_trip(spark, input_dir)
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    assert sort_rows(result) == sort_rows(
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    )


@pytest.mark.parametrize("seed", range(5))
def test_batch_merge_matches_tiktoken_with_random_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(150)}
    )
    tokens += [bytes([code]) for code in range(256)]
    ranks = {token: rank for rank, token in enumerate(rng.sample(tokens, len(tokens)))}
    reference = tiktoken.Encoding(
        "shuffled", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    pieces = [bytes(rng.choices(b"aabc", k=rng.randint(1, 20))) for _ in range(500)]
    merged = PairTable.build(ranks).merge(pieces)
    assert [memoryview(ids).cast("i").tolist() for ids in merged] == [
        reference.encode_ordinary(piece.decode()) for piece in pieces
    ]
