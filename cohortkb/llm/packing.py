"""Pack documents into training sequences by power-of-two decomposition.

Each document is cut into pieces whose lengths are powers of two, the longest first. Pieces of
equal length form a bucket and are sequences of their own: no sequence crosses documents and
none needs padding. A training step takes sequences of one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cohortkb.llm.encode import encoder
from cohortkb.llm.words import lists, slices

SCHEMA = "doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"
#: Bits of a sequence's id below its bucket, and below its task: a task numbers its sequences of a bucket from 0.
BUCKET_BITS, TASK_BITS = 58, 34


def piece_lengths(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of all pieces in order, and the document of each: full ones, then falling powers."""
    powers = 1 << np.arange(longest.bit_length() - 1, -1, -1)
    count = np.where(powers == longest, sizes[:, None] // longest, (sizes[:, None] & powers) > 0).astype(np.int64)
    return np.repeat(np.tile(powers, len(sizes)), count.ravel()), np.repeat(np.arange(len(sizes)), count.sum(axis=1))


def _pack(tokenizer: str, end_id: int, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, made = encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(64, np.int64)
        for batch in slices(batches):
            ids, cuts = own.encode(batch.column("text"), end_id)
            lengths, doc = piece_lengths(np.diff(cuts), longest)
            ends = np.cumsum(lengths)
            sequence = np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths).tolist():
                mine, bucket = np.flatnonzero(lengths == length), length.bit_length() - 1
                sequence[mine] = (bucket << BUCKET_BITS) + (part << TASK_BITS) + made[bucket] + np.arange(len(mine))
                made[bucket] += len(mine)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)), pa.array(ends - lengths - cuts[doc]), pa.array(lengths), lists(ids.view(np.int32), np.append(0, ends)),
                    pa.array(np.diff(cuts)[doc]), pa.array(sequence), pa.array(np.zeros(len(doc), np.int64)),
                ],
                [x.split()[0] for x in SCHEMA.split(", ")],
            )

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 2048) -> DataFrame:
    """Encode whole documents, add `end_id` to each, and pack them into sequences.

    `docs` has `doc_id` (long) and `text`; NULL and empty texts are packed as `end_id` alone.
    `longest` is a power of two. Returns one row per sequence: the piece in it (`doc_id`, `start`:
    ids of its document before it, `length`, `ids`, `doc_tokens`), `sequence_id` and `offset` in the
    sequence, always 0. Ids of sequences are unique; in their order, those of one bucket follow each
    other. They count up within each task that encoded documents, so nothing is shuffled, and they
    depend on how `docs` is partitioned.
    """
    return docs.select("doc_id", "text").mapInArrow(_pack(tokenizer, end_id, longest), SCHEMA)
