"""Corpus table access and the document conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tillroll.sources.tables import table_path

# Default definition of a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def plain_text(text: Column | str = "text") -> Column:
    """Return the text with null converted to an empty string and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce(text, lit("")))


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the named struct fields as columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def document_key(*content_cols: str) -> Column:
    """Build a key that distinguishes documents even if ids are null or reused. It sorts by ``doc_id``, nulls last."""
    content_hash = xxhash64(*content_cols, *map(isnull, content_cols))
    return struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id").alias("doc_id"),
        content_hash.alias("content"),
    )


def lookup_documents(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one full document for each row of ``keys_df``, whose ``key`` column holds values of ``key``.

    The other columns of ``keys_df`` are added, replacing existing columns with the same names. Documents are
    deduplicated before the shuffle.
    """
    extra_cols = [name for name in keys_df.columns if name != "key"]
    doc_cols = [
        col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in extra_cols
    ]
    # With identical key types on both sides, the join reuses the deduplication shuffle.
    key = key.cast(keys_df.schema["key"].dataType)
    deduplicated = docs.select(
        key.alias("key"), struct("*").alias("document")
    ).dropDuplicates(["key"])
    return deduplicated.join(keys_df, "key").select(*doc_cols, *extra_cols)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and a 0/1 ``label`` for at most ``max_examples`` labelled ids in ``docs``, sampled by id hash.

    Null ids and labels are ignored, an id with several labels takes the maximum, and texts are deduplicated.
    """
    valid_labels = labels.filter(isnotnull("doc_id") & isnotnull(label_col))
    id_labels = valid_labels.groupBy("doc_id").agg(
        (F.max(col(label_col).cast("int")) > 0).cast("int").alias("label")
    )
    matched = id_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", plain_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    one_per_id = examples.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("label").alias("label")
    )
    return one_per_id.groupBy("text").agg(F.max("label").alias("label"))
