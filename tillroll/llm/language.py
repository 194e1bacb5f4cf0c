"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. A trigram's vector binds the vectors of its letters, each rotated by its
position. A text's profile bundles the vectors of its trigrams, and a language's prototype bundles those of all its
training texts. The predicted language is the one whose prototype has the highest cosine similarity to the profile.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, length, lit

from tillroll.llm.corpus import in_fold, plain_text, read_corpus, with_struct_fields
from tillroll.llm.tasks import (
    Batches,
    iter_block_slices,
    map_batches,
    map_texts,
    sum_partition_arrays,
)
from tillroll.llm.tokens import LETTER, CharacterBuffer

UNDETERMINED = "und"

_SHORT_TEXT_CHARS = 40

# A trigram is encoded as three code points packed into one integer.
_CODE_BITS = 21
_SHIFTS = (2 * _CODE_BITS, _CODE_BITS, 0)
_TRIGRAMS_PER_PRODUCT = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """Language identification model with one row of ``prototypes`` for each of the ``languages``."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, dimensions: int = 2048, max_languages: int = 2000
    ) -> "LanguageProfiles":
        """Fit on the ``text`` of all rows with a non-null ``lang``. Rows are not deduplicated.

        ``dimensions`` must be a positive multiple of 8. More than ``max_languages`` languages raise a ``ValueError``,
        which bounds the size of the model sent to every task.
        """
        if dimensions <= 0 or dimensions % 8:
            raise ValueError("dimensions must be a positive multiple of 8")
        examples = docs.filter(isnotnull("lang")).select(
            col("lang").cast("string"), plain_text().alias("text")
        )
        languages = sorted(
            row.lang
            for row in examples.select("lang").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(f"the documents name more than {max_languages} languages")
        counts = map_batches(
            examples, _count_trigrams, "lang string, trigram bigint, count bigint"
        )
        totals = counts.groupBy("lang", "trigram").agg(F.sum("count").alias("count"))

        def bundle_prototypes(batches: Batches) -> np.ndarray:
            prototypes = np.zeros((len(languages), dimensions), np.int64)
            for batch in batches:
                for language in batch["lang"].unique():
                    lang_rows = batch.filter(pc.equal(batch["lang"], language))
                    bundle = _bundle(
                        lang_rows["trigram"].to_numpy(),
                        lang_rows["count"].to_numpy()[None],
                        dimensions,
                    )
                    prototypes[languages.index(language.as_py())] += bundle[0].astype(
                        np.int64
                    )
            return prototypes

        return cls(
            languages,
            sum_partition_arrays(
                totals, bundle_prototypes, (len(languages), dimensions)
            ),
        )

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the cosine similarity to its prototype (0 if negative).

        Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages.
        Ties go to the first language in code point order. Texts are never truncated.
        """
        return map_texts(self._predict_block, text, "lang_pred string, score double")

    def _predict_block(self, texts: pa.Array) -> pa.Array:
        trigrams, text_indices = _trigrams(texts)
        encoded = pa.array(trigrams).dictionary_encode()
        vocab = encoded.dictionary.to_numpy()
        counts = np.bincount(
            text_indices * len(vocab) + encoded.indices.to_numpy(),
            minlength=len(texts) * len(vocab),
        )
        counts = counts.reshape(len(texts), len(vocab))
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_trigrams = counts.any(axis=1)
            profiles = _bundle(vocab, counts[has_trigrams], self.prototypes.shape[1])
            similarities = np.einsum(
                "td,ld->tl",
                _l2_normalize(profiles),
                _l2_normalize(self.prototypes.astype(float)),
            )
            predictions[has_trigrams] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_trigrams] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, replacing any existing columns with those names.

    Only the text is used, so duplicate rows get equal results and null ids are kept. Empty input gives empty output.
    """
    return with_struct_fields(docs, profiles.predict(), "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    allowlist: list[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Return, unchanged, the rows whose predicted language is in ``allowlist`` (by default, all the model's languages).

    The default ``min_score`` is 4.5 standard deviations of the cosine similarity between random 2048-dimensional
    bipolar vectors, so texts in an unseen script are dropped. Short texts have too few trigrams to reach it, so their
    threshold scales with length. If the model has no languages and no allowlist is given, texts with a letter are kept.
    """
    if allowlist is None and not profiles.languages:
        return docs.filter(plain_text().rlike(r"\p{L}"))
    prediction = profiles.predict()
    languages = [
        name
        for name in (profiles.languages if allowlist is None else allowlist)
        if name != UNDETERMINED
    ]
    threshold = min_score * least(length("text") / _SHORT_TEXT_CHARS, lit(1))
    return docs.filter(
        prediction["lang_pred"].isin(languages) & (prediction["score"] >= threshold)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on three quarters of the corpus; the rest are marked ``held_out``."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, LanguageProfiles.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram centred on each letter and the index of its text. Non-letter neighbours are encoded as 0."""
    characters = CharacterBuffer(texts)
    is_letter = characters.kinds == LETTER
    letters = np.pad(characters.codes * is_letter, 1).astype(np.int64)
    positions = np.flatnonzero(is_letter)
    trigrams = (letters[:-2] << _SHIFTS[0] | letters[1:-1] << _SHIFTS[1] | letters[2:])[
        positions
    ]
    return trigrams, np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(positions, characters.text_starts)),
    )


def _count_trigrams(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            block_counts = pa.concat_arrays(
                [
                    pa.array(_trigrams(texts[block])[0]).value_counts()
                    for block in iter_block_slices(texts)
                ]
            )
            by_trigram = pa.Table.from_struct_array(block_counts).group_by(
                "values", use_threads=False
            )
            totals = by_trigram.aggregate([("counts", "sum")])
            columns = [
                pa.repeat(language, len(totals)),
                totals["values"],
                totals["counts_sum"],
            ]
            yield from pa.table(
                columns, names=["lang", "trigram", "count"]
            ).to_batches()


def _bundle(trigrams: np.ndarray, counts: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the weighted sum of the trigram vectors for each row of ``counts``.

    Weights scale with the square root of the count so that a few frequent trigrams do not dominate. They are rounded
    to integers, which keeps a text's profile exact regardless of the other texts in its block.
    """
    weights = np.rint(4 * np.sqrt(counts, dtype=np.float32))
    vectors = _bind(trigrams, dimensions)
    negative_sums = np.zeros((len(counts), dimensions), np.float32)
    for start in range(0, len(trigrams), _TRIGRAMS_PER_PRODUCT):
        chunk = slice(start, start + _TRIGRAMS_PER_PRODUCT)
        negative_sums += weights[:, chunk] @ np.unpackbits(
            vectors[chunk], axis=1
        ).astype(np.float32)
    return weights.sum(axis=1, keepdims=True, dtype=float) - 2 * negative_sums


def _bind(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the bit-packed trigram vectors. A set bit represents -1, so multiplication is XOR."""
    codes = np.stack([trigrams >> shift & ((1 << _CODE_BITS) - 1) for shift in _SHIFTS])
    alphabet, letter_indices = np.unique(codes, return_inverse=True)
    random_bytes = b"".join(
        hashlib.shake_128(code.to_bytes(4)).digest(dimensions // 8)
        for code in alphabet.tolist()
    )
    letter_vectors = np.frombuffer(random_bytes, np.uint8).reshape(-1, dimensions // 8)
    first, second, third = (
        np.roll(letter_vectors, pos, axis=1)[letter_indices[pos]] for pos in range(3)
    )
    return first ^ second ^ third


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
