"""Normalize case, accents, homoglyphs and leetspeak: "Ünlüсky 5p4m" becomes "uniucky spam"."""

import unicodedata

import numpy as np

from marketlake.llm.batches import find_run_starts

# Maps each Latin letter to its Cyrillic, Greek and Latin homoglyphs.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еєε",
    "g": "ɡ",
    "h": "нһΗ",
    "i": "іιıӏl",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "ηΝ",
    "o": "оοø",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υμ",
    "v": "ѵν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "Ζ",
}

# Leetspeak digits and symbols. 1 can mean i or l, which is why those two letters are folded together.
_DIGIT_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
_SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i"}

_DROPPED, _SPACE = 0, ord(" ")
_CODE_POINT_LIMIT = 2 << 16


def build_folding_table() -> np.ndarray:
    """Build a lookup table from each code point to its lower-case, unaccented form, a space, or ``_DROPPED``."""
    to_latin = {
        glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
    }

    def fold_character(character: str) -> int:
        category = unicodedata.category(character)
        if category in ("Mn", "Me", "Cf"):
            return _DROPPED
        bases = [
            part
            for part in unicodedata.normalize("NFKD", character)
            if not unicodedata.combining(part)
        ]
        base = bases[0] if len(bases) == 1 else character
        if not (base.isalnum() or base in _SYMBOL_SUBSTITUTIONS or category == "Mc"):
            return _SPACE
        return ord(
            to_latin.get(character)
            or to_latin.get(base)
            or to_latin.get(base.lower(), base.lower()[0])
        )

    return np.array(
        [fold_character(chr(code_point)) for code_point in range(_CODE_POINT_LIMIT)],
        np.uint32,
    )


def fold_texts(texts: list[bytes], table: np.ndarray) -> list[str]:
    """Return the folded words of each text, separated and surrounded by single spaces.

    Digits become letters only in words that contain a letter, so numbers are preserved. Symbols become
    letters only if the word continues after them, so punctuation still ends a word.
    """
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer(
        " \n ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    )
    folded = np.where(
        code_points < len(table), table.take(code_points, mode="clip"), code_points
    )
    folded[np.cumsum([1, *(len(text) + 3 for text in decoded)])] = ord("\n")
    folded = folded[folded != _DROPPED]
    _replace_leetspeak(folded)
    is_repeated_space = np.append(
        False, (folded[1:] == _SPACE) & (folded[:-1] == _SPACE)
    )
    return folded[~is_repeated_space].tobytes().decode("utf-32-le").split("\n")[1:-1]


def _replace_leetspeak(folded: np.ndarray) -> None:
    """Replace digits and symbols in place, based on the characters before and after each run of them."""
    positions = np.flatnonzero((folded > _SPACE) & (folded < ord("a")))
    run_starts = find_run_starts(positions - np.arange(len(positions)))
    run_lengths = np.diff(run_starts, append=len(positions))
    after_letter = np.repeat(folded[positions[run_starts] - 1] != _SPACE, run_lengths)
    before_letter = np.repeat(
        folded[positions[run_starts] + run_lengths] != _SPACE, run_lengths
    )

    letter_table = np.arange(ord("a"))
    fallback_table = np.arange(ord("a"))
    for character, letter in (_DIGIT_SUBSTITUTIONS | _SYMBOL_SUBSTITUTIONS).items():
        letter_table[ord(character)] = ord(letter)
    fallback_table[list(map(ord, _SYMBOL_SUBSTITUTIONS))] = _SPACE
    code_points = folded[positions]
    is_in_word = before_letter & (after_letter | (code_points == ord("$")))
    is_letter = np.where(
        fallback_table[code_points] == _SPACE, is_in_word, before_letter | after_letter
    )
    folded[positions] = np.where(
        is_letter, letter_table[code_points], fallback_table[code_points]
    )
