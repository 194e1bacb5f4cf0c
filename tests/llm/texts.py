"""Synthetic test documents and pure-Python reference implementations of shared operator logic."""

import random
import re
from collections.abc import Hashable, Iterable
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

# Syllables for two synthetic languages, one in Latin script and one in Cyrillic.
SYLLABLES = {
    "aa": "ka to mi ra su ne lo pe di fa gu ve".split(),
    "bb": "жи бо ру ще ля ци ма го ны те".split(),
}

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """Score predicted lang_pred matches licence clauses key node leader document count size epoch shard
    shuffle_key bucket row pieces tally label quality toxic item_id fingerprint rendered part a.b""".split()


def prose(seed: int, words: int = 120, language: str = "aa") -> str:
    rng = random.Random(seed)
    generated_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in generated_words)


LONG_TEXT = prose(1000, words=120_000)

EDGE_CASE_DOCUMENTS = [
    *[
        (doc_id, prose(doc_id, language=lang), lang, f"s{doc_id % 3}")
        for doc_id, lang in enumerate(["aa", "bb"] * 5)
    ],
    (10, None, "aa", "s0"),
    (11, "", None, "s1"),
    (12, " \t\r\n\x0b\x0c", "aa", None),
    (13, "123 ... 🙂\x00", "bb", "s2"),
    (14, LONG_TEXT, "aa", "s0"),
    (15, "ka" * 40_000, "aa", "s1"),
    (16, prose(0), None, None),
    *[(17, prose(17), "aa", "s2")] * 3,
    (18, prose(18), "aa", "s1"),
    (18, prose(19), "aa", "s1"),
    (None, prose(20), "aa", "s0"),
    (None, prose(2), "aa", "s0"),
    (None, None, None, None),
    (-(2**63), "ÀB c\u00a0d İ", "aa", "s0"),
]


def arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(f"own {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    columns = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=SCHEMAS[table_name].names
    ).to_pydict()
    return list(zip(*columns.values()))


def fold_of(doc_id: int, num_folds: int) -> int:
    return crc32(str(doc_id).encode()) % num_folds


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def label_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the label of its connected component."""
    labels = {node: i for i, node in enumerate(nodes)}
    for a, b in edges:
        if (old_label := labels[a]) != (new_label := labels[b]):
            labels = {
                node: new_label if label == old_label else label
                for node, label in labels.items()
            }
    return labels


def min_ids_by_label(ids: list[int | None], labels: list[int]) -> list[int | None]:
    """Return the minimum non-null ID for each row's label, or None if the label has only null IDs."""
    non_null_pairs = [
        (doc_id, label) for doc_id, label in zip(ids, labels) if doc_id is not None
    ]
    min_ids = {label: doc_id for doc_id, label in sorted(non_null_pairs, reverse=True)}
    return [min_ids.get(label) for label in labels]
