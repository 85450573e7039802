"""Finds stretches of words that repeat periodically, and collapses each to its first period.

An enhanced suffix array (suffixes, their ranks and common prefixes) stands in for a suffix tree. Two equal sequences
of d words, one right after the other, start at places i and i + d. Where their run ends, these two suffixes share exactly d
words, so they lie on different sides of a border in the array that has d common words. For each border, the suffixes
of the smaller side look up whether the places d words before and after them are on the other side. Each such square is then
moved to the left as far as its words still match, which gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in the shortest run. A run also repeats its period at least once.
LEAST_WORDS = 12
#: Any run holds a sequence of this many words twice; words outside of such sequences are in no run.
SEED_WORDS = LEAST_WORDS // 2
#: Words searched together, about, and places looked up at once; these bound a task's memory beyond its longest text.
BLOCK_WORDS, LOOKUPS = 400_000, 2_000_000

FOUND = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def _ranks_by_width(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of the sequences of 1, 2, 4, ... symbols from each place on, up to the width where all differ."""
    ranks = [np.unique(symbols, return_inverse=True)[1]]
    while ranks[-1].max() + 1 < len(symbols):
        width, ahead = 1 << (len(ranks) - 1), np.zeros(len(symbols), "i8")
        ahead[:-width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (len(symbols) + 1) + ahead, return_inverse=True)[1])
    return ranks


def _matching(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """Number of equal symbols from the places ``a`` and ``b`` on, or from there back."""
    count = np.zeros(len(a), "i8")
    for level in range(len(ranks) - 1, -1, -1):
        width, rank = 1 << level, ranks[level]
        first, second = (a - count - width + 1, b - count - width + 1) if backwards else (a + count, b + count)
        inside = np.minimum(first, second) >= 0
        count += width * (inside & (rank[np.maximum(first, 0)] == rank[np.maximum(second, 0)]))
    return count


def _sides(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between suffixes: where the interval to its left begins, and where the one to its right ends."""
    values = [-2, *common[1:].tolist(), -1]
    low, high, open_borders = [0] * len(values), [0] * len(values), [0]
    for border in range(1, len(values)):
        value = values[border]
        while values[open_borders[-1]] >= value:
            high[open_borders.pop()] = border
        low[border] = open_borders[-1]
        open_borders.append(border)
    return np.array(low, "i8"), np.array(high, "i8")


def find_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every maximal run of ``LEAST_WORDS`` or more.

    The first and the last symbol must occur nowhere else.
    """
    ranks = _ranks_by_width(symbols)
    rank = ranks[-1]
    suffixes = np.empty_like(rank)
    suffixes[rank] = np.arange(len(rank))
    common = np.zeros(len(rank), "i8")
    common[1:] = _matching(ranks, suffixes[:-1], suffixes[1:])
    low, high = _sides(common)
    border = np.flatnonzero(common)
    low, high, depth = low[border], high[border], common[border]
    left_is_smaller = border - low <= high - border
    first, last = np.where(left_is_smaller, low, border), np.where(left_is_smaller, border, high)
    other_first, other_last = np.where(left_is_smaller, border, low), np.where(left_is_smaller, high, border)

    starts, periods = [np.zeros(0, "i8")], [np.zeros(0, "i8")]
    total = np.cumsum(last - first)
    cuts = np.searchsorted(total, np.arange(LOOKUPS, total[-1], LOOKUPS)) if len(total) else []
    for part in np.split(np.arange(len(border)), cuts):
        sizes = (last - first)[part]
        at = np.repeat(part, sizes)
        place = suffixes[first[at] + np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
        for step in (depth[at], -depth[at]):
            partner = place + step
            found = rank[np.clip(partner, 0, len(rank) - 1)]
            square = (partner >= 0) & (partner < len(rank)) & (found >= other_first[at]) & (found < other_last[at])
            starts.append(np.minimum(place, partner)[square])
            periods.append(depth[at][square])
    start, period = np.concatenate(starts), np.concatenate(periods)
    end = start + 2 * period
    start = start - _matching(ranks, start - 1, start + period - 1, backwards=True)
    long_enough = end - start >= LEAST_WORDS
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    # Multiples of a run's period give the same run again; the smallest comes first.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return start[new], (end - start)[new], period[new]


def _repeated_parts(symbols: np.ndarray) -> np.ndarray:
    """Places of the words that lie in a sequence of ``SEED_WORDS`` words which its text holds twice.

    ``symbols`` of different texts differ. Equal hashes of different sequences only add places.
    """
    count = len(symbols) - SEED_WORDS + 1
    if count < 2:
        return np.zeros(0, "i8")
    mixed = np.zeros(count, "u8")
    for offset in range(SEED_WORDS):
        mixed = (mixed ^ symbols[offset : offset + count].astype("u8")) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed)
    equal = mixed[order[1:]] == mixed[order[:-1]]
    seeds = np.union1d(order[1:][equal], order[:-1][equal])
    change = np.bincount(seeds, minlength=len(symbols) + 1) - np.bincount(seeds + SEED_WORDS, minlength=len(symbols) + 1)
    return np.flatnonzero(np.cumsum(change)[:-1])


def runs_of_texts(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, length and period of every run, by text, start and period. Texts are lists of words."""
    symbols, ends = [], []
    for words in texts:
        known, base = {}, len(symbols)
        symbols += [base + known.setdefault(word, len(known)) for word in words]
        ends.append(len(symbols))
    symbols, ends = np.array(symbols, "i8"), np.array(ends, "i8")
    places = _repeated_parts(symbols)
    if not len(places):
        return (np.zeros(0, "i8"),) * 4
    # Gaps between the parts become one symbol each that occurs nowhere else.
    moved = np.arange(len(places)) + np.cumsum(np.diff(places, prepend=-2) > 1)
    parts = -1 - np.arange(moved[-1] + 2)
    parts[moved] = symbols[places]
    origin = np.zeros(len(parts), "i8")
    origin[moved] = places
    start, length, period = find_runs(parts)
    start = origin[start]
    text = np.searchsorted(ends, start, side="right")
    start = start - np.concatenate([[0], ends])[text]
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    dropped = np.zeros(len(words) + 1, "i8")
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return b" ".join([words[n] for n in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)] if runs else words)


def collapse_runs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id column, ``runs`` of each whole text, and the text ``collapsed`` to the first period of each run.

    Words are parted by ASCII white space and numbered from 0. A run is a stretch of words with a smallest period that it
    holds at least twice, ``LEAST_WORDS`` long or longer, which no neighbouring word extends. Runs are sorted by
    start and period. A word goes if any run contains it after that run's first period; those left are joined by one blank.

    Null and empty texts have no runs and collapse to an empty text. Rows that share an id are searched one by one. Other
    columns are ignored. An empty table gives no rows. Nothing is shuffled.
    """
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(keys: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        text, start, length, period = runs_of_texts(texts)
        offsets = np.searchsorted(text, np.arange(len(texts) + 1))
        runs = list(zip(start.tolist(), length.tolist(), period.tolist()))
        collapsed = [_collapsed(words, runs[a:b]) for words, a, b in zip(texts, offsets, offsets[1:])]
        fields = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], fields=list(run_type))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields)
        return pa.RecordBatch.from_arrays([keys, lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, held = 0, [], 0
            for row, text in enumerate(batch.column(1).cast(pa.binary()), start=1):
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1])
                if held >= BLOCK_WORDS or row == len(batch):
                    yield search(batch.column(0).slice(first, row - first), texts)
                    first, texts, held = row, [], 0

    return named.mapInArrow(collapse, f"id {named.schema['id'].dataType.simpleString()}, {FOUND}").withColumnRenamed("id", id_column)


def run_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """What ``collapse_runs`` finds in each text, in short: the number of runs, the longest one, and digests of all.

    The longest run is the one of greatest length, then smallest start, then smallest period; its columns are null where
    there is none. ``exponent_milli`` is its length in thousandths of its period. ``runs_sha256`` is over a line
    ``start,length,period`` for each run.
    """
    found = collapse_runs(docs, id_column, text_column)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("longest.shortness")
    return found.withColumn("longest", longest).select(
        id_column, F.size("runs").cast("bigint").alias("n_runs"), "longest.start", length.alias("length"), "longest.period",
        F.expr("-longest.shortness * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
