"""Count the tokens a unigram tokenizer would produce for each text, without materialising them.

Aho-Corasick yields vocabulary matches ordered by end position, and the Viterbi recursion tracks only
the best score and its token count. The rules follow the SentencePiece and Hugging Face unigram
encoders:

- A path is replaced only by a strictly higher score, so ties go to the longest final piece.
- A character missing from the vocabulary may be treated as unknown, scored at the minimum score minus ten.
- With byte fallback, an unknown character produces one token per byte. Otherwise consecutive unknown
  characters merge into one token.

Scores are accumulated in double precision.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlake.llm.batches import Chunks, apply_text_kernel
from marketlake.llm.expressions import null_to_empty
from marketlake.llm.memo import MemoCache

UNKNOWN_PENALTY = 10.0

_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")


@dataclass(frozen=True)
class UnigramModel:
    """Vocabulary pieces and scores. ``normalizer`` is a serialised SentencePiece model used to normalise text."""

    scores: dict[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def read(cls, path: str) -> "UnigramModel":
        """Load the non-special pieces, scores and normalisation rules from a SentencePiece model file.

        BPE models store merge ranks as scores, which are converted to log-probabilities using Zipf's
        law. A BPE encoder merges greedily instead, so token counts for these models are approximate.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(scores, 1)
            }
        return cls(scores, any(map(model.is_byte, ids)), model.serialized_model_proto())


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_chars`` and ``n_tokens``. Both counts are zero for null or empty text.

    Rows are processed independently, without a shuffle, regardless of their ids and other columns.
    """

    def count_chunk_tokens(chunks: Chunks) -> Iterator[pa.Array]:
        split_words = _build_word_splitter(model)
        count_pieces = MemoCache(_build_piece_counter(model)).__getitem__
        for texts in chunks:
            yield pa.array(
                [sum(map(count_pieces, split_words(text))) for text in texts],
                pa.int64(),
            )

    n_chars = F.length(null_to_empty("text")).cast("bigint").alias("n_chars")
    return docs.select(
        "doc_id",
        n_chars,
        apply_text_kernel(count_chunk_tokens, "bigint", "text").alias("n_tokens"),
    )


def _build_word_splitter(model: UnigramModel) -> Callable[[bytes], list[str]]:
    """Build a function that normalises text and splits it into words.

    The text is left unsplit if a piece or a run of unknown characters could cross a word boundary.
    """
    normalize = (
        SentencePieceProcessor(model_proto=model.normalizer).normalize
        if model.normalizer
        else str
    )
    can_split = all(map(_WORD_PATTERN.fullmatch, model.scores)) and (
        model.byte_fallback or "▁" in model.scores
    )

    def split_words(text: bytes) -> list[str]:
        normalized = normalize(text.decode(errors="replace"))
        return _WORD_PATTERN.findall(normalized) if can_split else [normalized]

    return split_words


def _build_piece_counter(model: UnigramModel) -> Callable[[str], int]:
    automaton = ahocorasick.Automaton()
    for piece, score in model.scores.items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    alphabet = {piece for piece in model.scores if len(piece) == 1}
    unknown_score = min(model.scores.values()) - UNKNOWN_PENALTY

    def count_pieces(word: str) -> int:
        matches = automaton.iter(word)
        if not alphabet.issuperset(word):
            unknown_matches = [
                (pos, (1, unknown_score))
                for pos, char in enumerate(word)
                if char not in alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        # Viterbi state per prefix: (best score, token count, whether the last piece is unknown).
        best = [(0.0, 0, False)] + [None] * len(word)
        for end, (length, score) in matches:
            prefix_score, n_pieces, prev_is_unknown = best[end + 1 - length]
            if best[end + 1] is None or prefix_score + score > best[end + 1][0]:
                if score != unknown_score:
                    best[end + 1] = prefix_score + score, n_pieces + 1, False
                else:
                    n_added = (
                        len(word[end].encode())
                        if model.byte_fallback
                        else int(not prev_is_unknown)
                    )
                    best[end + 1] = prefix_score + score, n_pieces + n_added, True
        return best[-1][1]

    return count_pieces
