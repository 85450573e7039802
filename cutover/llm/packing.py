"""Packs documents into training sequences of equal attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import documents, in_slices
from cutover.llm.word_encoder import END_ID, default_tokenizer_file, word_encoder

#: Tokens a sequence holds.
CAPACITY = 4096
#: Cost of attention over a piece of n tokens: LINEAR * n + QUADRATIC * n * n.
LINEAR, QUADRATIC = 1.0, 1.0 / 2048
#: Tokens packed together; bounds a task's memory.
BLOCK_TOKENS = 4_000_000
#: Texts or pieces that a task holds as Python objects at once, besides the ids of its block.
ROWS = 500

PIECES = (
    "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def sequence_sizes(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Room of the sequences that hold exactly ``tokens``: full ones, then falling powers of two.

    Trainers run lengths that are powers of two without padding, so no sequence is padded.
    """
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def balanced_pieces(lengths: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Deal documents of the given token counts to sequences of nearly equal cost.

    Whole multiples of ``capacity`` are cut off long documents first. What is left goes, longest
    first, to the sequence of lowest cost that has room for all of it; only where none has, the
    roomiest takes what it can and the rest is dealt on. Returns (document, start, length,
    sequence, offset) for each piece. The pieces fill every sequence.
    """
    pieces, rest = [], []
    sequence = 0
    for doc, n in enumerate(lengths.tolist()):
        whole = n // capacity * capacity
        for start in range(0, whole, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if n > whole:
            rest.append((n - whole, doc, whole))
    size = np.array(sequence_sizes(sum(n for n, _, _ in rest), capacity), "i8")
    room, cost = size.copy(), np.zeros(len(size))
    rest.sort(key=lambda piece: (-piece[0], piece[1]))
    for n, doc, start in rest:
        while n:
            open_to = np.flatnonzero(room >= n)
            chosen = int(open_to[cost[open_to].argmin()] if len(open_to) else room.argmax())
            taken = min(n, int(room[chosen]))
            pieces.append((doc, start, taken, sequence + chosen, int(size[chosen] - room[chosen])))
            room[chosen] -= taken
            cost[chosen] += LINEAR * taken + QUADRATIC * taken * taken
            n, start = n - taken, start + taken
    return pieces


def pack_documents(
    docs: DataFrame, id_column: str, text_column: str, tokenizer_file: str, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise every whole text, end it with ``END_ID`` and pack the ids into sequences.

    Returns a row for each piece: the id column, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Each task packs the documents it reads in blocks, so nothing is
    shuffled and no task holds more than a block beyond its longest text.

    A null or empty text is a document of one id. Rows with a null or repeated id are packed like
    others, each on its own. Other columns are ignored. An empty table gives no rows.
    """
    named = docs.select(F.col(id_column).alias("document"), F.col(text_column).alias("text"))
    kind = named.schema["document"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = word_encoder(tokenizer_file), np.array([END_ID], "<u4").tobytes()
        sequences = TaskContext.get().partitionId() << 36
        keys, encoded, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequences, held
            lengths = np.array([len(ids) // 4 for ids in encoded], "i8")
            pieces = np.array(balanced_pieces(lengths, capacity), "i8")
            for first in range(0, len(pieces), ROWS):
                doc, start, length, sequence, offset = pieces[first : first + ROWS].T
                out = [
                    pa.array([keys[d] for d in doc], key_type),
                    pa.array(start),
                    pa.array(length),
                    pa.array([encoded[d][4 * a : 4 * (a + n)] for d, a, n in zip(doc, start, length)], pa.binary()),
                    pa.array(lengths[doc]),
                    pa.array(sequence + sequences),
                    pa.array(offset),
                ]
                yield pa.RecordBatch.from_arrays(out, names)
            sequences += int(pieces[:, 3].max()) + 1
            keys.clear(), encoded.clear()
            held = 0

        for batch in in_slices(batches, ROWS):
            key_type = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                keys.append(key)
                encoded.append(encode(text) + end)
                held += len(encoded[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield from packed()
        if keys:
            yield from packed()

    names = ["document", *(column.split()[0] for column in PIECES.split(", "))]
    schema = f"document {kind.simpleString()}, {PIECES}"
    return named.mapInArrow(pack, schema).withColumnRenamed("document", id_column)


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all of ``documents`` into sequences of 4096 tokens; ids are shown by their checksum."""
    pieces = pack_documents(documents(spark, base_dir), "doc_id", "text", default_tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
