"""Byte-level byte-pair encoding and decoding in DuckDB, inside Spark's tasks."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import documents

#: Parts of a text that are encoded on their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of the texts that are coded together.
BATCH_BYTES = 2_000_000
#: Words held at most before the memory starts anew.
KNOWN_WORDS = 1_000_000
#: Characters of a word that is encoded by single steps.
SHORT_WORD = 32

# Every round looks at the words that still have a pair to merge and contracts the pair of lowest rank in each: the
# leftmost, and in the same round the next ones of that rank that do not overlap it, as single steps would do in turn. (A
# pair with the new token never ranks lower than the token.) So a long run of one letter takes few rounds. A token's id is
# its rank. ``best`` is the lowest rank in the word; a word without one is done.
ENCODE = """
WITH RECURSIVE tokens AS (
    SELECT word, position, id, pair, min(pair) OVER (PARTITION BY word) AS best
    FROM (SELECT word, position, id, lead(id) OVER (PARTITION BY word ORDER BY position) AS next_id FROM letters)
    LEFT JOIN merges USING (id, next_id)
  UNION ALL
    SELECT word, position, id, pair, min(pair) OVER (PARTITION BY word) AS best
    FROM (
        SELECT word, id, row_number() OVER in_word AS position, lead(id) OVER in_word AS next_id
        FROM (
            SELECT word, position, CASE WHEN merged THEN best ELSE id END AS id,
                   lag(merged) OVER (PARTITION BY word ORDER BY position) AS gone
            FROM (
                SELECT *, pair = best AND (position - coalesce(
                    max(CASE WHEN pair IS DISTINCT FROM best THEN position END)
                        OVER (PARTITION BY word ORDER BY position), 0)) % 2 = 1 AS merged
                FROM tokens WHERE best IS NOT NULL
            )
        )
        WHERE gone IS NOT TRUE
        WINDOW in_word AS (PARTITION BY word ORDER BY position)
    )
    LEFT JOIN merges USING (id, next_id)
)
SELECT word, list(id ORDER BY position) AS ids FROM tokens WHERE best IS NULL GROUP BY word ORDER BY word
"""

# The same for short words, where single steps are few: contracts the leftmost pair of lowest rank only. ``best`` packs
# rank and position into one number, so that its minimum is that pair.
ENCODE_SHORT = """
WITH RECURSIVE tokens AS (
    SELECT word, position, id, min(pair::BIGINT << 32 | position) OVER (PARTITION BY word) AS best
    FROM (SELECT word, position, id, lead(id) OVER (PARTITION BY word ORDER BY position) AS next_id FROM letters)
    LEFT JOIN merges USING (id, next_id)
  UNION ALL
    SELECT word, position, id, min(pair::BIGINT << 32 | position) OVER (PARTITION BY word) AS best
    FROM (
        SELECT word, position, CASE WHEN position = best & 4294967295 THEN (best >> 32)::INTEGER ELSE id END AS id,
               lead(CASE WHEN position = best & 4294967295 THEN (best >> 32)::INTEGER ELSE id END) OVER in_word AS next_id
        FROM (
            SELECT word, position, id, best, lag(position) OVER (PARTITION BY word ORDER BY position) AS before
            FROM tokens WHERE best IS NOT NULL
        )
        WHERE before IS DISTINCT FROM best & 4294967295
        WINDOW in_word AS (PARTITION BY word ORDER BY position)
    )
    LEFT JOIN merges USING (id, next_id)
)
SELECT word, list(id ORDER BY position) AS ids FROM tokens WHERE best IS NULL GROUP BY word ORDER BY word
"""

DECODE = """
SELECT text, string_agg(letters, '' ORDER BY position) AS letters
FROM ids JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


def default_rank_file() -> str:
    """The multilingual ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class BytePairs:
    """Encodes and decodes with the ranks of one file."""

    def __init__(self, rank_file: str):
        import duckdb
        import regex

        with open(rank_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
        self._find = regex.compile(SPLIT).findall
        self._letters = np.array([ranks[bytes([byte])] for byte in range(256)], "i4")
        merges = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self._duck = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        left, right, rank = (pa.array(column, pa.int32()) for column in zip(*merges))
        self._load("merges", pa.table({"id": left, "next_id": right, "pair": rank}))
        # Bytes as characters of the same number: their order is kept and any byte is allowed.
        words = pa.table({"id": pa.array(ranks.values()), "letters": pa.array([t.decode("latin-1") for t in ranks])})
        self._load("vocabulary", words)
        self._known: dict[str, bytes] = {}

    def _load(self, name: str, table: pa.Table) -> None:
        self._duck.register("given", table)
        self._duck.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._duck.unregister("given")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._find(text) for text in texts]
        distinct = set().union(*split)
        new = distinct.difference(self._known)
        if len(self._known) + len(new) > KNOWN_WORDS:
            self._known.clear()
            new = distinct
        for query, words in (
            (ENCODE_SHORT, [word for word in new if len(word) <= SHORT_WORD]), (ENCODE, [word for word in new if len(word) > SHORT_WORD])
        ):
            if words:
                self._learn(query, words)
        return [b"".join(map(self._known.__getitem__, words)) for words in split]

    def _learn(self, query: str, words: list[str]) -> None:
        raw = [word.encode() for word in words]
        sizes = np.array([len(word) for word in raw])
        word = np.repeat(np.arange(len(raw)), sizes)
        position = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        ids = self._letters[np.frombuffer(b"".join(raw), "u1")]
        self._duck.register("letters", pa.table({"word": word.astype("i4"), "position": position.astype("i4"), "id": ids}))
        found = self._duck.sql(query).to_arrow_table().column("ids").combine_chunks()
        self._duck.unregister("letters")
        flat, ends = found.flatten().to_numpy().astype("<u4").tobytes(), found.offsets.to_numpy() * 4
        self._known.update((w, flat[a:b]) for w, a, b in zip(words, ends.tolist(), ends[1:].tolist()))

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        ids = np.frombuffer(b"".join(encoded), "<u4").astype("i8")
        text = np.repeat(np.arange(len(encoded)), [len(one) // 4 for one in encoded])
        self._duck.register("ids", pa.table({"text": text, "position": np.arange(len(ids)), "id": ids}))
        rows = self._duck.execute(DECODE).fetchall()
        self._duck.unregister("ids")
        found = {text: letters.encode("latin-1") for text, letters in rows}
        return [found.get(text, b"") for text in range(len(encoded))]


@lru_cache(maxsize=2)
def byte_pairs(rank_file: str) -> BytePairs:
    """One coder a Python worker, so that tasks run there in turn share its tables and known words."""
    return BytePairs(rank_file)


def encode_texts(docs: DataFrame, id_column: str, text_column: str, rank_file: str) -> DataFrame:
    """Encode every whole text and decode it again: the id column, ``n_tokens``, ``ids`` and ``decoded``.

    ``ids`` are little-endian unsigned 32-bit integers; ``decoded`` are the bytes that they stand for. Each distinct
    part of the texts a worker sees is encoded once. Null and empty texts have no ids. Rows that share an id are
    encoded one by one, and other columns are ignored. An empty table gives no rows.
    """
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(rank_file)
        for batch in batches:
            for part in _parts(batch.column(1).to_pylist(), BATCH_BYTES):
                texts = [text or "" for text in batch.column(1)[part.start : part.stop].to_pylist()]
                ids = coder.encode(texts)
                decoded = coder.decode(ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[part.start : part.stop],
                        pa.array([len(one) // 4 for one in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(decoded, pa.binary()),
                    ],
                    ["id", "n_tokens", "ids", "decoded"],
                )

    schema = f"id {named.schema['id'].dataType.simpleString()}, n_tokens bigint, ids binary, decoded binary"
    return named.mapInArrow(code, schema).withColumnRenamed("id", id_column)


def _parts(texts: Iterable[str | None], most: int) -> Iterator[range]:
    """Ranges of neighbouring texts of about ``most`` characters each."""
    first = size = place = 0
    for place, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= most:
            yield range(first, place)
            first, size = place, 0
    if first < place:
        yield range(first, place)


def document_byte_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode all of ``documents``; ids and decoded bytes are shown by their SHA-256."""
    coded = encode_texts(documents(spark, base_dir), "doc_id", "text", default_rank_file())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
