import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from marketlake.llm.queries import PIECE_MODEL, token_counts
from marketlake.llm.tables import get_tokenizer_path
from marketlake.llm.unigram import UnigramModel, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    read_stored_rows,
    with_colliding_columns,
)


def make_hf_token_counter(model: UnigramModel):
    """Return a Hugging Face unigram token counter that uses the same vocabulary and encodes whole normalized texts."""
    min_score = min(model.scores.values())
    byte_pieces = [
        (f"<0x{code:02X}>", min_score) for code in range(256) if model.byte_fallback
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            [("<unk>", min_score), *byte_pieces, *model.scores.items()],
            0,
            model.byte_fallback,
        )
    )
    normalize = (
        SentencePieceProcessor(model_proto=model.normalizer).normalize
        if model.normalizer
        else str
    )
    return lambda text: len(tokenizer.encode(normalize(text or "")).ids)


def serialize_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize the scores and an ``<unk>`` piece as a SentencePiece unigram model protobuf."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        encoded = piece.encode()
        fields = struct.pack(
            f"<BB{len(encoded)}sBfBB",
            0x0A,
            len(encoded),
            encoded,
            0x15,
            score,
            0x18,
            piece_type,
        )
        return bytes([0x0A, len(fields)]) + fields

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(piece, score, 1) for piece, score in scores.items()
    )


@pytest.fixture(scope="module")
def model():
    return UnigramModel.read(get_tokenizer_path(PIECE_MODEL))


def counts(spark, texts: list[str], model: UnigramModel) -> list[int]:
    return [
        row.n_tokens
        for row in sorted(
            count_tokens(make_documents_df(spark, enumerate(texts)), model).collect()
        )
    ]


def test_breaks_score_ties_by_longest_last_piece(spark):
    scores = {
        "a": -1.0,
        "b": -1.0,
        "c": -1.0,
        "d": -1.0,
        "abc": -2.0,
        "cd": -1.0,
        "bd": -2.0,
    }
    assert counts(spark, ["abcd", "bd", "a??b?"], UnigramModel(scores)) == [3, 1, 4]


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(3))
def test_counts_match_hugging_face_with_tied_scores(spark, seed, byte_fallback):
    rng = random.Random(seed)
    pieces = {
        "a",
        "b",
        "▁",
        *("".join(rng.choices("ab▁é", k=rng.randint(2, 4))) for _ in range(40)),
    }
    model = UnigramModel(
        {piece: -float(rng.randint(1, 3)) for piece in sorted(pieces)}, byte_fallback
    )
    texts = ["".join(rng.choices("aabb▁é😀", k=rng.randint(0, 30))) for _ in range(400)]
    assert counts(spark, texts, model) == list(map(make_hf_token_counter(model), texts))


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize(
    "pieces", ["▁ a b . ▁a ab ▁. ..", "▁ a b . ▁a a. .b", "a b . ab"]
)
def test_pretokenization_never_splits_pieces_or_unknown_runs(
    spark, pieces, byte_fallback
):
    rng = random.Random(6)
    model = UnigramModel(dict.fromkeys(pieces.split(), -1.0), byte_fallback)
    texts = [
        "".join(rng.choices("aabb▁▁..é😀_7\n", k=rng.randint(0, 30)))
        for _ in range(400)
    ]
    assert counts(spark, texts, model) == list(map(make_hf_token_counter(model), texts))


def test_handles_edge_case_rows(spark, model):
    count_hf_tokens = make_hf_token_counter(model)
    expected = [
        (doc_id, len(text or ""), count_hf_tokens(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        count_tokens(
            with_colliding_columns(make_documents_df(spark, EDGE_CASE_ROWS)), model
        )
    ) == sort_rows(expected)
    assert counts(spark, [], model) == []


def test_counts_match_hugging_face_on_generated_documents(spark, data_dir, model):
    dataset_dir = f"{data_dir}/sf0.001"
    count_hf_tokens = make_hf_token_counter(model)
    rows = read_stored_rows(dataset_dir, "documents", "doc_id", "text")
    assert sort_rows(token_counts(spark, dataset_dir)) == sort_rows(
        (doc_id, len(text), count_hf_tokens(text)) for doc_id, text in rows
    )


def test_unigram_model_counts_match_sentencepiece(spark, data_dir, model, tmp_path):
    # Scores rounded to multiples of 0.5 sum exactly even in SentencePiece's float32 and produce many ties.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        serialize_unigram_model(
            {piece: round(2 * score) / 2 for piece, score in model.scores.items()}
        )
    )
    texts = [
        text for (text,) in read_stored_rows(f"{data_dir}/sf0.001", "documents", "text")
    ]
    encoded = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert counts(spark, texts, UnigramModel.read(str(path))) == list(map(len, encoded))


def test_bpe_model_counts_approximate_sentencepiece(spark, data_dir, model):
    texts = [
        text for (text,) in read_stored_rows(f"{data_dir}/sf0.001", "documents", "text")
    ]
    encoded = SentencePieceProcessor(model_proto=model.normalizer).encode(texts)
    assert sum(counts(spark, texts, model)) == pytest.approx(
        sum(map(len, encoded)), rel=0.02
    )
