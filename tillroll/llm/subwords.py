"""Texts as lower-cased words, and words as subword ids of a published byte-pair vocabulary."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column

from tillroll.llm.tasks import iter_block_slices, map_texts

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ID_TYPE = np.dtype("<u2")

# Work is done once per distinct word of a block, so large blocks pay.
WORD_BLOCK_BYTES = 32 << 20

# Each word is merged by itself, behind one space. Merging takes quadratic time, so long words go in stretches.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,64}"


class TokenizedBlock:
    """The words of a block of texts, between ASCII white space and with A to Z lowered.

    Word ``i`` is ``distinct[indices[i]]``, and text ``t`` has the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        trimmed = (
            pc.ascii_trim_whitespace(pc.ascii_lower(texts[block]))
            for block in iter_block_slices(texts)
        )
        lists = pa.chunked_array(
            pc.ascii_split_whitespace(pc.if_else(pc.equal(own, ""), None, own))
            for own in trimmed
        )
        encoded = pc.list_flatten(lists).dictionary_encode().combine_chunks()
        self.distinct = encoded.dictionary
        self.indices = encoded.indices.to_numpy()
        self.counts = pc.list_value_length(lists).fill_null(0).to_numpy()
        self.bounds = np.concatenate([[0], np.cumsum(self.counts)]).astype(np.int32)
        self._searched = self._places = None
        # Arrow would keep the split texts' memory for itself, while what follows needs as much from numpy.
        del lists
        pa.default_memory_pool().release_unused()

    def places_in(self, listed: pa.Array) -> np.ndarray:
        """Each distinct word's place in ``listed``, or else its length. Asking again for one array costs nothing."""
        if listed is not self._searched:
            self._searched, self._places = (
                listed,
                pc.index_in(self.distinct, listed).fill_null(len(listed)).to_numpy(),
            )
        return self._places


class WordFunction(NamedTuple):
    """Makes one value of the type ``returns`` for each text of a block."""

    compute: Callable[[TokenizedBlock], pa.Array]
    returns: str


def map_words(text: Column | str, **functions: WordFunction) -> Column:
    """A struct with a field for each function. The whole text, null read as empty, is split only once for all."""

    def compute(texts: pa.Array) -> pa.Array:
        words = TokenizedBlock(texts)
        return pa.StructArray.from_arrays(
            [function.compute(words) for function in functions.values()],
            list(functions),
        )

    fields = ", ".join(
        f"{name}: {function.returns}" for name, function in functions.items()
    )
    return map_texts(compute, text, f"struct<{fields}>", WORD_BLOCK_BYTES)


@dataclass(frozen=True)
class Subwords:
    """A byte-level vocabulary: the bytes of each piece, in the order of the ids. It can spell any text."""

    pieces: list[bytes]

    @classmethod
    def load(cls, path: str | None = None) -> "Subwords":
        """Read a tiktoken rank file, by default from the folder that ``TOKENIZER_DIR`` names.

        Only the submitting machine needs the file.
        """
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"pass a rank file, or set TOKENIZER_DIR to a folder that holds {DEFAULT_VOCABULARY}"
            )
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        ranked = sorted(
            (int(rank), base64.b64decode(piece))
            for piece, rank in map(bytes.split, lines)
        )
        if len(ranked) > np.iinfo(ID_TYPE).max:
            raise ValueError(
                f"a vocabulary may have at most {np.iinfo(ID_TYPE).max} pieces"
            )
        return cls([piece for _, piece in ranked])

    def encode(self, text: Column | str = "text") -> Column:
        """The ids of all of a text's words, as a binary with two bytes for each. Null is read as empty."""
        return map_words(text, pieces=self.spelling)["pieces"]

    @property
    def spelling(self) -> WordFunction:
        """``encode`` for use beside other functions of the words."""
        return self.spelling_with(pa.array([], pa.string()))

    def spelling_with(self, frequent: pa.Array) -> WordFunction:
        """``spelling`` that merges the ``frequent`` words once, now, instead of again in every block that has them."""
        ready = self._merged(frequent)

        def spell(words: TokenizedBlock) -> pa.Array:
            places = words.places_in(frequent).copy()
            others = np.flatnonzero(places == len(frequent))
            places[others] += np.arange(len(others))
            distinct = pa.concat_arrays(
                [ready, self._merged(words.distinct.take(others))]
            ).take(places)
            return pc.binary_join(
                pa.ListArray.from_arrays(words.bounds, distinct.take(words.indices)),
                b"",
            )

        return WordFunction(spell, "binary")

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        ranks = {piece: rank for rank, piece in enumerate(self.pieces)}
        return tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _starts_word(self) -> np.ndarray:
        return np.array([piece.startswith(b" ") for piece in self.pieces])

    def _merged(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        spaced = pa.ListArray.from_arrays(
            [0, len(words)], pc.utf8_replace_slice(words, 0, 0, " ")
        )
        ids = self._merger.encode_to_numpy(pc.binary_join(spaced, "")[0].as_py())
        offsets = (
            np.append(np.flatnonzero(self._starts_word[ids]), len(ids))
            * ID_TYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(ids.astype(ID_TYPE)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)
