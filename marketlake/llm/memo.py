"""A bounded memoization cache for words that a tokenizer processes repeatedly."""

from collections.abc import Callable, Iterable


class MemoCache(dict):
    """Memoize ``compute(word)`` as ``cache[word]``. Long words are not cached, and the cache is cleared when full."""

    def __init__(
        self, compute: Callable, max_entries: int = 400_000, max_word_length: int = 48
    ):
        super().__init__()
        self._compute = compute
        self._entries = max_entries
        self._longest = max_word_length

    def fill(self, words: Iterable, compute_batch: Callable[[list], Iterable]) -> None:
        """Cache the missing words that are within the length limit, computing them in one batch."""
        if len(self) >= self._entries:
            self.clear()
        missing = [
            word for word in words if word not in self and len(word) <= self._longest
        ]
        self.update(zip(missing, compute_batch(missing)))

    def __missing__(self, word):
        value = self._compute(word)
        if len(word) <= self._longest:
            if len(self) >= self._entries:
                self.clear()
            self[word] = value
        return value
