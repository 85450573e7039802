"""Token ids in raw shard files, with a minimal perfect hash index for access by document key.

A shard is two files. ``<name>.ids`` holds the ids of its documents one after another, nothing
else, as unsigned integers of ``width`` bytes. ``<name>.index`` holds where each record starts and a
perfect hash of the keys: levels of bit arrays, in each of which a set bit stands for one key. A key
is looked up by hashing it once a level, counting the set bits before its own and comparing a
stored fingerprint, so a lookup costs the same in a shard of any size.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutover.llm.common import documents, stored
from cutover.llm.word_encoder import END_ID, default_tokenizer_file, word_encoder
from cutover.sources.workspace import Workspace

#: Bits of a level for each key that it has to place.
SPREAD = 2
#: Bits between two stored counts of set bits.
STRIDE = 512
#: Bytes of ids read from a shard at a time.
CHUNK_BYTES = 8_000_000


def key_hashes(keys: Iterable) -> np.ndarray:
    """Two 64-bit hashes of each key's text, one to place it and one as its fingerprint."""
    digests = b"".join(xxhash.xxh3_128_digest(b"" if key is None else b"=" + str(key).encode()) for key in keys)
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)) % np.uint64(size)


class PerfectHash:
    """Maps each of n distinct keys to its own number below n, in a few bits a key."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray):
        self.sizes, self.bits, self.fingerprints = sizes, bits, fingerprints
        counts = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), STRIDE // 8), dtype="i8") if len(bits) else []
        self._before = np.concatenate([[0], np.cumsum(counts, dtype="i8")]).astype("i8")

    @classmethod
    def of(cls, hashes: np.ndarray) -> PerfectHash:
        """Build from the two hashes of each key; keys must be distinct."""
        left, levels = hashes[:, 0], []
        while len(left):
            slots = _slots(left, len(levels), SPREAD * len(left))
            taken = np.bincount(slots.astype("i8"), minlength=SPREAD * len(left))
            levels.append(taken == 1)
            left = left[taken[slots.astype("i8")] > 1]
        sizes = np.array([len(level) for level in levels], "i8")
        made = cls(sizes, np.packbits(np.concatenate([*levels, np.zeros(0, bool)])), np.zeros(len(hashes), "u4"))
        made.fingerprints[made._numbers(hashes)] = hashes[:, 1].astype("u4")
        return made

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(len(hashes), -1, "i8")
        first = 0
        for level, size in enumerate(self.sizes.tolist()):
            open_keys = np.flatnonzero(found < 0)
            bit = _slots(hashes[open_keys, 0], level, size).astype("i8") + first
            hit = (self.bits[bit >> 3] >> (7 - (bit & 7)).astype("u1")) & 1 == 1
            found[open_keys[hit]] = self._rank(bit[hit])
            first += size
        return found

    def _rank(self, bit: np.ndarray) -> np.ndarray:
        """Set bits before each given one: a stored count and at most a stride of bits behind it."""
        block, byte = bit // STRIDE, bit >> 3
        span = block[:, None] * (STRIDE // 8) + np.arange(STRIDE // 8)
        inside = np.where(span < byte[:, None], np.bitwise_count(self.bits[np.minimum(span, len(self.bits) - 1)]), 0)
        part = np.bitwise_count(self.bits[byte] >> (8 - (bit & 7)).astype("u1"))
        return self._before[block] + inside.sum(axis=1, dtype="i8") + np.where(bit & 7, part, 0)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the keys with these hashes, -1 for keys that are not in the set."""
        found = self._numbers(hashes)
        known = found >= 0
        known[known] = self.fingerprints[found[known]] == hashes[known, 1].astype("u4")
        return np.where(known, found, -1)


class TokenShard:
    """One written shard, open for reading."""

    def __init__(self, path: str):
        self._files, self._path = fs.FileSystem.from_uri(path)
        with self._files.open_input_file(f"{self._path}.index") as file, np.load(io.BytesIO(file.read())) as index:
            self.keys = pa.ipc.open_stream(index["keys"].tobytes()).read_all().column(0)
            self._first, self._starts, self._width = index["first"], index["starts"], int(index["width"])
            self._hash = PerfectHash(index["sizes"], index["bits"], index["fingerprints"])

    def find(self, keys: Iterable) -> list[range]:
        """The records of each key in this shard; an empty range for a key it does not hold."""
        numbers = self._hash(key_hashes(keys))
        return [range(self._first[n, 0], self._first[n, 1]) if n >= 0 else range(0) for n in numbers.tolist()]

    def read(self, records: range) -> list[np.ndarray]:
        """Ids of some neighbouring records, with one read."""
        if not records:
            return []
        starts = self._starts[records.start : records.stop + 1]
        with self._files.open_input_file(f"{self._path}.ids") as file:
            raw = file.read_at(int(starts[-1] - starts[0]) * self._width, int(starts[0]) * self._width)
        return np.split(np.frombuffer(raw, f"<u{self._width}").astype("<u4"), starts[1:-1] - starts[0])

    def get(self, key) -> list[np.ndarray]:
        """Ids of every document stored under ``key``, in file order."""
        return self.read(self.find([key])[0])

    def batches(self) -> Iterator[tuple[range, int, list[np.ndarray]]]:
        """All records in file order, some at a time: which they are, ids before them, their ids."""
        first, last = 0, len(self._starts) - 1
        while first < last:
            limit = self._starts[first] + CHUNK_BYTES // 4
            stop = max(first + 1, min(last, int(np.searchsorted(self._starts, limit))))
            yield range(first, stop), int(self._starts[first]), self.read(range(first, stop))
            first = stop


def _write_shard(path: str, records: Iterator[tuple[object, bytes]], width: int, key_type: pa.DataType) -> dict:
    """Write sorted records as a new shard; equal keys lie next to each other."""
    files, place = fs.FileSystem.from_uri(path)
    files.create_dir(place.rpartition("/")[0], recursive=True)
    keys, sizes = [], []
    with files.open_output_stream(f"{place}.ids") as out:
        for key, ids in records:
            keys.append(key)
            sizes.append(len(ids) // 4)
            out.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
    begins = [n for n, key in enumerate(keys) if n == 0 or key != keys[n - 1]]
    runs = np.array([begins, [*begins[1:], len(keys)]], "i8").T.reshape(-1, 2)
    hashes = key_hashes(keys[n] for n in begins)
    found = PerfectHash.of(hashes)
    first = np.zeros_like(runs)
    first[found._numbers(hashes)] = runs
    table = pa.table({"key": pa.array(keys, key_type)})
    raw = pa.BufferOutputStream()
    with pa.ipc.new_stream(raw, table.schema) as writer:
        writer.write_table(table)
    with files.open_output_stream(f"{place}.index") as out:
        packed = io.BytesIO()
        np.savez(
            packed, keys=np.frombuffer(raw.getvalue(), "u1"), first=first, starts=np.cumsum([0, *sizes], dtype="i8"), width=width,
            sizes=found.sizes, bits=found.bits, fingerprints=found.fingerprints,
        )
        out.write(packed.getvalue())
    return {"path": path, "documents": len(keys), "tokens": sum(sizes)}


def write_token_files(
    docs: DataFrame, id_column: str, text_column: str, folder: str, tokenizer_file: str, width: int = 2
) -> DataFrame:
    """Tokenise every whole text and write the ids below ``folder`` in ascending order of the id.

    ``folder`` is a URI that all executors reach through pyarrow. ``width`` is the bytes an id takes;
    2 suits vocabularies of up to 65,536. Returns the manifest, a row for each shard in order:
    ``shard``, ``path``, ``documents``, ``tokens`` and ``first_token`` (ids in earlier shards). Every attempt of
    a task writes files of its own name and the manifest lists those of the attempt that counts, so a
    lost executor leaves at most files that no manifest names.

    Documents are dealt by ranges of id, and rows that share an id by where they were read, so a very
    common id spreads over shards. A null or empty text is a document of one id, ``END_ID``. Null ids come
    first and are found under ``None``. Other columns are ignored. An empty table gives no shards.
    """
    named = docs.select(
        F.col(id_column).alias("key"), F.col(text_column).alias("text"), F.monotonically_increasing_id().alias("read_as")
    )
    in_order = named.repartitionByRange("key", "read_as").sortWithinPartitions("key", "read_as")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        encode, end = word_encoder(tokenizer_file), np.array([END_ID], "<u4").tobytes()

        def records():
            for batch in (b for part in ([first], batches) for b in part):
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                    yield key, encode(text) + end

        part = TaskContext.get().partitionId()
        name = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}"
        row = {"part": part} | _write_shard(name, records(), width, first.column(0).type)
        yield pa.RecordBatch.from_pylist([row])

    written = in_order.mapInArrow(write, "part bigint, path string, documents bigint, tokens bigint")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return stored(written, "token_manifest").select(
        (F.row_number().over(Window.orderBy("part")) - 1).alias("shard"), "path", "documents", "tokens",
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token"),
    )


def read_token_files(manifest: DataFrame, key_type: str = "bigint") -> DataFrame:
    """Read all documents of written shards back: ``key``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit. Every
    key is looked up in its shard's index, and a record that it does not lead to is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, first_token in ((r["path"], r["first_token"]) for b in batches for r in b.to_pylist()):
            shard = TokenShard(path)
            for records, start, ids in shard.batches():
                keys = shard.keys[records.start : records.stop]
                for record, found in zip(records, shard.find(keys.to_pylist())):
                    if record not in found:
                        raise ValueError(f"the index of {path} does not lead to record {record}")
                sizes = np.array([len(x) for x in ids], "i8")
                starts = first_token + start + np.cumsum(sizes) - sizes
                raw = pa.array([x.tobytes() for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [keys.combine_chunks(), pa.array(starts), pa.array(sizes), raw], ["key", "start", "n_tokens", "ids"]
                )

    shards = max(1, manifest.count())
    return manifest.select("path", "first_token").repartition(shards).mapInArrow(
        read, f"key {key_type}, start bigint, n_tokens bigint, ids binary"
    )


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all of ``documents`` to shard files, read them back and sum them up."""
    folder = Workspace.isolated(spark, "token_files").path("shards")
    manifest = write_token_files(documents(spark, base_dir), "doc_id", "text", folder, default_tokenizer_file())
    return read_token_files(manifest).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
