r"""Pre-tokenize text like the standard byte-level BPE split pattern, without using a regex.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

With its lookahead encoded in the character classes, the pattern reduces to a small DFA. Each character
defines a state transition function. Function composition is associative, so the states at all positions
are computed by a vectorized prefix scan with doubling strides instead of a per-character loop.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.batches import offsets

# Character classes. BLANK is whitespace followed by more whitespace or the end of the text. Whitespace
# followed by anything else is LEADING_SPACE if it is a space and LAST_BLANK otherwise. QUOTE_1 and
# QUOTE_2 are apostrophes that start a one- or two-letter contraction. BORDER separates two texts.
_CLASSES = (
    SYMBOL,
    LETTER,
    DIGIT,
    BLANK,
    LEADING_SPACE,
    LAST_BLANK,
    QUOTE_1,
    QUOTE_2,
    BORDER,
) = range(9)

# DFA states: the type of the current piece. OWES_1 and OWES_2 are contractions with one or two letters left.
_STATES = COMPLETE, SPACE, WORD, NUMBER, SYMBOLS, BLANKS, OWES_1, OWES_2 = range(8)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]


def _next_state(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a character and whether that character starts a new piece."""
    if char_class == LETTER and state in (OWES_1, OWES_2):
        return (COMPLETE if state == OWES_1 else OWES_1), False
    if char_class in (QUOTE_1, QUOTE_2) and state not in (SYMBOLS, SPACE):
        return (OWES_1 if char_class == QUOTE_1 else OWES_2), True
    if char_class == BLANK:
        return BLANKS, state != BLANKS
    if char_class in (LEADING_SPACE, LAST_BLANK, BORDER):
        return (
            SPACE if char_class == LEADING_SPACE else COMPLETE
        ), char_class != BORDER
    run_state = {LETTER: WORD, DIGIT: NUMBER}.get(char_class, SYMBOLS)
    return run_state, state not in (run_state, SPACE)


@dataclass(frozen=True)
class Splitter:
    """Table-driven DFA. Transition functions are indexed by id, starting with one per character class."""

    classes: np.ndarray
    functions: np.ndarray
    composed: np.ndarray
    begins_piece: np.ndarray

    @classmethod
    def build(cls) -> "Splitter":
        """Build the transition tables, closed under composition. ``composed[f, g]`` applies f, then g."""
        transitions = np.array(
            [
                [_next_state(state, char_class) for state in _STATES]
                for char_class in _CLASSES
            ],
            np.uint8,
        )
        class_functions = [tuple(row) for row in transitions[:, :, 0].tolist()]

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        functions = list(class_functions)
        for function in functions:
            functions.extend(
                sorted(
                    {compose(function, step) for step in class_functions}
                    - set(functions)
                )
            )
        composed = [
            [functions.index(compose(first, second)) for second in functions]
            for first in functions
        ]
        tables = (
            np.array(functions, np.uint8),
            np.array(composed, np.uint8),
            transitions[:, :, 1].astype(bool),
        )
        return cls(_classify_code_points(), *tables)

    def piece_bounds(self, texts: list[bytes]) -> np.ndarray:
        """Return the starting byte offset of each piece in the concatenated texts, plus the end offset.

        Pieces never span two texts. Invalid UTF-8 bytes are treated as symbols.
        """
        decoded = [text.decode(errors="surrogateescape") for text in texts]
        code_points = np.frombuffer(
            "\0".join([*decoded, "\0"]).encode("utf-32-le", "surrogatepass"), np.uint32
        )
        boundaries = np.append(
            offsets([len(text) + 1 for text in decoded])[1:] - 1, len(code_points) - 1
        )
        char_classes = self._classify(code_points, boundaries)
        prev_states = np.append(np.uint8(COMPLETE), self._states(char_classes)[:-1])

        byte_widths = (
            np.ones(len(code_points), np.uint8)
            + (code_points >= 0x80)
            + (code_points >= 0x800)
            + (code_points >= 0x10000)
        )
        byte_widths[(code_points >= 0xDC80) & (code_points <= 0xDCFF)] = 1
        byte_widths[boundaries] = 0
        return offsets(byte_widths)[
            np.append(self.begins_piece[char_classes, prev_states], True)
        ]

    def _classify(self, code_points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        char_classes = self.classes[code_points]
        char_classes[boundaries] = BORDER
        last_blanks = np.flatnonzero(
            (char_classes[:-1] == BLANK)
            & (char_classes[1:] != BLANK)
            & (char_classes[1:] != BORDER)
        )
        char_classes[last_blanks] = np.where(
            code_points[last_blanks] == ord(" "), LEADING_SPACE, LAST_BLANK
        )
        quotes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = [
                code_points[quotes + offset] == ord(letter)
                for offset, letter in enumerate(suffix, 1)
            ]
            char_classes[quotes[np.all(matches, axis=0)]] = (
                QUOTE_1 if len(suffix) == 1 else QUOTE_2
            )
        return char_classes

    def _states(self, char_classes: np.ndarray) -> np.ndarray:
        """Return the state after each character. The scan skips a position once its function is constant."""
        is_constant = (self.functions == self.functions[:, :1]).all(axis=1)
        function_ids, stride = char_classes.copy(), 1
        pending = np.flatnonzero(~is_constant[function_ids])
        while len(pending := pending[pending >= stride]):
            function_ids[pending] = composed_ids = self.composed[
                function_ids[pending - stride], function_ids[pending]
            ]
            pending = pending[~is_constant[composed_ids]]
            stride = stride * 2
        return self.functions[:, COMPLETE][function_ids]


def _classify_code_points() -> np.ndarray:
    """Map each code point to a character class, using Arrow's Unicode tables (newer than Python's)."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype(np.uint32)
    utf8 = code_points.tobytes().decode("utf-32-le").encode()
    starts = np.flatnonzero(np.frombuffer(utf8 + b" ", np.uint8) & 0xC0 != 0x80).astype(
        np.int32
    )
    characters = pa.StringArray.from_buffers(
        len(code_points), pa.py_buffer(starts), pa.py_buffer(utf8)
    )
    classes = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = DIGIT
    classes[_WHITE_SPACE] = BLANK
    return classes
