"""Text embedding: the built-in hashing embedder and a hook for supplied models.

The built-in embedder is feature hashing (Weinberger et al., ICML 2009): tokens are maximal
runs of Unicode letters and digits of the lower-cased text, and each token adds 1 at slot
(first 8 hex digits of its md5, unsigned) mod `dim`. It is lexical, not semantic.
Tokenising and hashing run in the JVM; only the slot numbers travel to Python, in Arrow
batches, where NumPy counts them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

from cohortkb.config import EMBED_DIM, EMBEDDER_NAME
from cohortkb.functions.columns import tokens


def hash_slots(text: Column, dim: int = EMBED_DIM) -> Column:
    """Slot of every token of the text (empty for NULL or token-free text)."""
    digits = next((n for n in range(1, 8) if 16**n % dim == 0), 8)  # those before them add multiples of `dim`
    slot = lambda t: F.pmod(F.conv(F.substring(F.md5(t), 9 - digits, digits), 16, 10).cast("bigint"), F.lit(dim))
    return F.transform(F.coalesce(tokens(text), F.array().cast("array<string>")), slot).cast("array<int>")


def _count_slots(dim: int):
    """Token counts per slot. Arrow lists come and go as they are: turning them into pandas objects costs more than counting."""

    @arrow_udf("array<float>")
    def count_slots(slots: pa.Array) -> pa.Array:
        counts = np.zeros((len(slots), dim), dtype=np.float32)
        numbers, bounds = slots.values.to_numpy(), slots.offsets.to_numpy()
        for i in range(len(slots)):
            counts[i] = np.bincount(numbers[bounds[i] : bounds[i + 1]], minlength=dim)
        return pa.ListArray.from_arrays(np.arange(len(slots) + 1, dtype=np.int32) * dim, counts.ravel())

    return count_slots


def hashing_embedding(text: Column, dim: int = EMBED_DIM) -> Column:
    """The built-in embedding of a text column: `dim` token counts as array<float>."""
    return _count_slots(dim)(hash_slots(text, dim))


@dataclass(frozen=True)
class Embedder:
    """An embedding model by its name: built-in hashing to `dim` slots, or `encode`.

    `encode` maps a list of texts to a float32 matrix with one row per text. Vectors of models
    with different names are never compared.
    """

    name: str = EMBEDDER_NAME
    dim: int = EMBED_DIM
    encode: Callable[[list[str]], np.ndarray] | None = None

    def embed(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Append `embedding` and `embedder` to every row."""
        return embed_text(df, text_col, self.encode, self.name, self.dim)


def embed_text(
    df: DataFrame,
    text_col: str = "text",
    embedder: Callable[[list[str]], np.ndarray] | None = None,
    name: str | None = None,
    dim: int = EMBED_DIM,
) -> DataFrame:
    """Append `embedding` (array<float>) and `embedder` (its name) to every row.

    Without `embedder` the built-in hashing embedder is used. A supplied embedder maps a list
    of texts to a float32 matrix with one row per text; it is created once per task and
    called once per Arrow batch.
    """
    if embedder is None:
        return df.withColumns(
            {"embedding": hashing_embedding(F.col(text_col), dim), "embedder": F.lit(name or EMBEDDER_NAME)}
        )

    @pandas_udf("array<float>")
    def run(texts: pd.Series) -> pd.Series:
        matrix = np.asarray(embedder([t if t is not None else "" for t in texts]), dtype=np.float32)
        return pd.Series(list(matrix))

    return df.withColumns({"embedding": run(F.col(text_col)), "embedder": F.lit(name or "custom")})


def check_uniform(index: DataFrame) -> tuple[int, str]:
    """Raise unless every embedding has the same length and one embedder name occurs.

    One aggregation over the index; returns (dimension, embedder name).
    """
    row = index.agg(
        F.min(F.size("embedding")).alias("dmin"),
        F.max(F.size("embedding")).alias("dmax"),
        F.min("embedder").alias("emin"),
        F.max("embedder").alias("emax"),
        F.count(F.when(F.col("embedder").isNull(), 1)).alias("enull"),
    ).first()
    if row is None or row["dmin"] is None:
        return 0, ""
    if row["dmin"] != row["dmax"]:
        raise ValueError(f"embeddings differ in length: {row['dmin']} and {row['dmax']}")
    if row["emin"] != row["emax"] or row["enull"]:
        raise ValueError(f"more than one embedder: {row['emin']} and {row['emax']}")
    return int(row["dmin"]), row["emin"]
