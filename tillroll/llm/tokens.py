"""Unicode-aware tokenization of a block of texts into numpy arrays of characters and tokens."""

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. Combining marks are classed as digits: they are not letters, but they do not end a word.
SPACE, SIGN, DIGIT, LETTER = range(4)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_char_class_table() -> np.ndarray:
    class_by_category = {"L": LETTER, "N": DIGIT, "M": DIGIT, "Z": SPACE, "C": SPACE}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    char_classes = np.fromiter(
        (class_by_category.get(category[0], SIGN) for category in categories), np.uint8
    )
    char_classes[ord("\n")] = SIGN
    return char_classes


class CharacterBuffer:
    """The concatenated texts of a block, each terminated by a newline.

    Lowercasing and apostrophe normalization preserve character positions, so offsets are also valid for the
    original texts.
    """

    def __init__(self, texts: pa.Array, lower: bool = True):
        strings = (pc.utf8_lower(texts) if lower else texts).to_pylist()
        self.joined = "\n".join([*strings, ""]).replace("’", "'")
        self.codes = to_code_points(self.joined)
        self.kinds = _build_char_class_table().take(self.codes)
        self.text_starts = np.cumsum([0, *(len(string) + 1 for string in strings)])


class Tokens:
    """The word tokens of a block, plus its punctuation tokens if ``signs`` is true.

    A word is a run of letters and digits, including internal apostrophes. A punctuation token is a run of the same
    mark or symbol, or a single newline. Text ``i`` has the tokens from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = True, signs: bool = False):
        self.characters = CharacterBuffer(texts, lower)
        codes = self.characters.codes
        char_classes = self.characters.kinds
        in_word = char_classes >= DIGIT
        in_word[1:-1] |= (codes[1:-1] == ord("'")) & in_word[:-2] & in_word[2:]
        continues_run = np.zeros(len(codes) + 1, bool)
        continues_run[1:-1] = (in_word[1:] & in_word[:-1]) | (
            (codes[1:] == codes[:-1]) & (codes[1:] != ord("\n"))
        )
        self._cuts = np.flatnonzero(~continues_run)
        run_starts = self._cuts[:-1]
        self._kept = np.flatnonzero(
            char_classes[run_starts] != SPACE if signs else in_word[run_starts]
        )
        self.starts, self.ends = self._cuts[self._kept], self._cuts[self._kept + 1]
        self.bounds = np.searchsorted(self.starts, self.characters.text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token, from the sum of its code points weighted by a random factor per position."""
        run_lengths = np.diff(self._cuts)
        offsets = np.arange(len(self.characters.codes)) - np.repeat(
            self._cuts[:-1], run_lengths
        )
        factors = splitmix64(np.arange(run_lengths.max()))
        return splitmix64(
            np.add.reduceat(
                factors.take(offsets) * self.characters.codes, self._cuts[:-1]
            )[self._kept]
        )

    @cached_property
    def spellings(self) -> pa.Array:
        """Each token as a string."""
        encoded = self.characters.joined.encode()
        char_starts = np.append(
            np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80),
            len(encoded),
        )
        offsets = pa.py_buffer(char_starts[self._cuts].astype(np.int32))
        return pa.StringArray.from_buffers(
            len(self._cuts) - 1, offsets, pa.py_buffer(encoded)
        ).take(self._kept)

    def words_of(self, text_index: int) -> list[str]:
        return self.spellings[
            self.bounds[text_index] : self.bounds[text_index + 1]
        ].to_pylist()
