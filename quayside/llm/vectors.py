"""Convert embedding columns to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.inputs import deduplicate_by_id

IS_FINITE = "coalesce(forall(embedding, x -> abs(x) < DOUBLE('inf')), false)"


def select_vectors_by_id(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, deduplicated with :func:`deduplicate_by_id`."""
    is_float = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    embedding_expr = (
        "embedding" if is_float else "CAST(embedding AS ARRAY<DOUBLE>) AS embedding"
    )
    typed_df = vectors.selectExpr("BIGINT(vec_id) AS vec_id", embedding_expr)
    return deduplicate_by_id(typed_df, "vec_id", "embedding")


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padding shorter vectors."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = np.zeros((len(embeddings), n_dims))
    matrix[np.arange(n_dims) < np.diff(embeddings.offsets)[:, None]] = (
        embeddings.flatten()
    )
    return matrix


def as_unit_vectors(embeddings: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """L2-normalize nonzero vectors, rescaling them first to avoid overflow."""
    matrix = as_matrix(embeddings, n_dims)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
