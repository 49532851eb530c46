"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ko", "tu", "ri", "mak", "sok"],
    "lé": ["lé", "eau", "on", "ière", "va", "ç"],
    "жи": ["жи", "ва", "ло", "стр", "ю", "не"],
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "data",
    "spans",
    "label",
    "size",
    "key",
    "count",
    "copy",
    "n_copies",
    "a.b",
)


def generate_text(rng: random.Random, n_words: int, language: str = "ka") -> str:
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices("xyz", k=rng.randint(0, 1))
    return " ".join(words)


def make_documents_df(spark, texts, ids=None, **columns):
    """Build a three-partition documents DataFrame that includes :data:`CONFLICTING_COLUMNS`."""
    table = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
        **{
            name: pa.array(["mine"] * len(texts), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(table)).repartition(3)


def make_embeddings_df(spark, vectors, ids=None, element_type=pa.float32()):
    table = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
        **{
            name: pa.array([0] * len(vectors), pa.int32())
            for name in ("score", "kept", "block")
        },
    }
    return spark.createDataFrame(pa.table(table)).repartition(3)


def read_sample_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
