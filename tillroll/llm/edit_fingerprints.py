"""Document fingerprints from a randomised embedding of edit distance (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a random walk emits the current character, and a random bit decides whether it advances. The bit depends
only on the step and the character and is shared by all texts, so the walks over two similar texts diverge at an edit
and soon resynchronise. A small edit distance thus gives a small Hamming distance between the outputs. A fingerprint
samples that output, and ``edit_join`` joins on its bands of samples to find near-duplicate candidates.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    zip_with,
)

from tillroll.llm.corpus import plain_text
from tillroll.llm.tasks import make_arrow_udf
from tillroll.llm.tokens import to_code_points, splitmix64

# Each sample is one byte, so a band is one 64-bit integer.
SAMPLES_PER_BAND = 8

# The random bits repeat after this many steps, and are indexed by code point modulo this prime.
_RANDOM_BIT_STEPS = 1 << 13
_RANDOM_BIT_CHARACTERS = 251

# A sample jumps to a later step about ln(steps) times, so this many jumps are enough for any text.
_SAMPLE_MOVES = 64

# Characters per vectorised group. Below the minimum number of texts, a plain loop gives the same result faster.
_CHARACTERS_PER_GROUP = 1 << 20
_MIN_GROUP_SIZE = 16


@dataclass(frozen=True)
class EditEmbedding:
    """Computes fingerprints of ``walks * bands_per_walk`` bands, comparable only if made with the same settings."""

    walks: int = 3
    bands_per_walk: int = 8
    seed: int = 0

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the full text's fingerprint as an array of bands. Null and empty texts have all-zero bands."""

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.array(list(self.bands_of_columns(texts)[0]))

        return make_arrow_udf(fingerprint_batch, "array<bigint>")(plain_text(text))

    def bands_of_columns(self, *columns: pa.Array) -> np.ndarray:
        """Compute ``bands`` for each column, processing each distinct text only once across all columns."""
        encoded = pa.chunked_array(columns).dictionary_encode().combine_chunks()
        return self.bands(encoded.dictionary)[
            encoded.indices.to_numpy().reshape(len(columns), -1)
        ]

    def bands(self, texts: pa.Array) -> np.ndarray:
        """Return the fingerprints of non-null texts as matrix rows. Texts of similar length are batched together."""
        samples = np.zeros((len(texts), *self._sample_steps.shape[:2]), np.uint8)
        lengths = pc.utf8_length(texts).to_numpy()
        pending = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        while len(pending):
            group, pending = np.split(
                pending, [max(1, _CHARACTERS_PER_GROUP // lengths[pending[0]])]
            )
            codes = [to_code_points(text) for text in texts.take(group).to_pylist()]
            exit_steps = (
                self._walk_together(codes)
                if len(group) >= _MIN_GROUP_SIZE
                else map(self._walk_alone, codes)
            )
            samples[group] = list(map(self._sample, codes, exit_steps))
        return samples.reshape(len(texts), -1).view("<i8")

    def _walk_alone(self, codes: np.ndarray) -> np.ndarray:
        """Return, for each walk and character, the first step at which the walk has moved past that character."""
        characters = (codes % _RANDOM_BIT_CHARACTERS).astype(np.uint8).tobytes()
        step_mask = _RANDOM_BIT_STEPS - 1
        exit_steps = np.empty((self.walks, len(codes)), np.int64)
        for walk in range(self.walks):
            step, dwell_times = 0, [row.tobytes() for row in self._stays[walk]]
            exit_steps[walk] = [
                step := step + dwell_times[character][step & step_mask]
                for character in characters
            ]
        return exit_steps

    def _walk_together(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """Vectorise ``_walk_alone`` across texts, one character position at a time. The longest must come first."""
        char_offsets = np.zeros((len(texts), len(texts[0])), np.int32)
        for row, codes in zip(char_offsets, texts):
            row[: len(codes)] = codes % _RANDOM_BIT_CHARACTERS * _RANDOM_BIT_STEPS
        walk_offsets = (
            np.arange(self.walks, dtype=np.int32)[:, None] * self._stays[0].size
        )
        # Each position starts with its offsets into the dwell-time table and is overwritten with its exit steps.
        positions = np.ascontiguousarray(char_offsets.T)[:, None] + walk_offsets
        steps = np.zeros_like(positions[0])
        for position in positions:
            position += steps & (_RANDOM_BIT_STEPS - 1)
            steps = np.add(steps, self._stays.take(position), out=position)
        return [positions[: len(codes), :, i].T for i, codes in enumerate(texts)]

    def _sample(self, codes: np.ndarray, exit_steps: np.ndarray) -> np.ndarray:
        """Return one byte per sample, hashed from the character emitted at the sampled step.

        Each sample ranks all steps randomly and takes the top-ranked step that the walk reaches. Samples are thus
        uniform over a text of any length, and two texts agree on a sample about as often as their walks emit the same
        character at a step of the longer walk.
        """
        jumps = self._sample_steps
        last_jump = (jumps >= exit_steps[:, -1, None, None]).argmax(
            axis=2, keepdims=True
        ) - 1
        steps = np.take_along_axis(jumps, last_jump, axis=2)[..., 0]
        emitted = codes.take(
            [
                row.searchsorted(step.astype(row.dtype), "right")
                for row, step in zip(exit_steps, steps)
            ]
        )
        return splitmix64(
            (steps * jumps.shape[1] + np.arange(jumps.shape[1])) << 21 | emitted
        ) >> np.uint64(56)

    @cached_property
    def _stays(self) -> np.ndarray:
        """Dwell times: the number of steps until the walk advances, indexed by walk, character and arrival step."""
        size = (self.walks, _RANDOM_BIT_CHARACTERS, _RANDOM_BIT_STEPS)
        advances = np.random.default_rng([self.seed, 0]).integers(0, 2, size, bool)
        advances[..., -1] = True
        steps = np.arange(_RANDOM_BIT_STEPS, dtype=np.int16)
        next_move = np.minimum.accumulate(
            np.where(advances, steps, _RANDOM_BIT_STEPS)[..., ::-1], axis=-1
        )[..., ::-1]
        return (next_move - steps + 1).astype(np.uint8)

    @cached_property
    def _sample_steps(self) -> np.ndarray:
        """The steps that outrank all earlier steps, as in jump consistent hashing, indexed by walk and sample."""
        size = (self.walks, self.bands_per_walk * SAMPLES_PER_BAND)
        rng = np.random.default_rng([self.seed, 1])
        steps = [np.zeros(size)]
        while len(steps) < _SAMPLE_MOVES:
            steps.append(
                np.minimum(np.floor((steps[-1] + 1) / (1 - rng.random(size))), 2.0**40)
            )
        return np.stack(steps, axis=-1).astype(np.int64)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples: 1 for identical texts, and about 0.05 for unrelated ones."""

    def count_mismatches(left_band: Column, right_band: Column) -> Column:
        difference = left_band.bitwiseXOR(right_band)
        for shift in (4, 2, 1):
            difference = difference.bitwiseOR(shiftrightunsigned(difference, shift))
        return bit_count(difference.bitwiseAND(0x0101010101010101))

    band_mismatches = zip_with(left, right, count_mismatches)
    total_mismatches = aggregate(band_mismatches, lit(0), lambda acc, x: acc + x)
    return 1 - total_mismatches / (F.size(left) * SAMPLES_PER_BAND)


def as_hex(fingerprint: Column) -> Column:
    return lower(
        array_join(transform(fingerprint, lambda band: lpad(F.hex(band), 16, "0")), "")
    )
