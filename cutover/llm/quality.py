"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import documents, forget_shared, stored

#: Share of the pooled covariance, and of its mean variance on the diagonal, in a class covariance.
POOLED, DIAGONAL = 0.1, 0.01
#: Statistics of a text, all transformed to be roughly normal among texts of one class.
FEATURES = (
    "words", "word_length", "distinct_words", "lines", "repeated_lines", "upper", "digits", "marks", "symbols",
    "mark_runs", "other_bytes", "repeated_words", "distinct_bytes",
)
_BYTES = np.arange(256, dtype="u1")
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGITS = (_BYTES >= 48) & (_BYTES <= 57)
_MARKS = np.isin(_BYTES, list(b".,;:!?'\"()-"))
_SYMBOLS = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_LOWER & ~_DIGITS & ~_MARKS


def _log_share(part: float, whole: float) -> float:
    """Log odds of a share, steadied for short texts."""
    return float(np.log((part + 0.5) / (max(whole - part, 0.0) + 0.5)))


def text_statistics(text: bytes) -> list[float]:
    """The statistics named in ``FEATURES`` of one whole UTF-8 text."""
    counts = np.bincount(np.frombuffer(text, "u1"), minlength=256)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct = set(words)
    letters = int(counts[_UPPER | _LOWER].sum())
    visible = len(text) - int(counts[:33].sum())
    marks = int(counts[_MARKS].sum())
    per_byte = counts[counts > 0] / max(1, len(text))
    return [
        float(np.log1p(len(words))),
        float(np.log1p(visible / max(1, len(words)))),
        _log_share(len(distinct), len(words)),
        float(np.log1p(len(lines))),
        _log_share(len(lines) - len(set(lines)), len(lines)),
        _log_share(int(counts[_UPPER].sum()), letters),
        _log_share(int(counts[_DIGITS].sum()), visible),
        _log_share(marks, visible),
        _log_share(int(counts[_SYMBOLS].sum()), visible),
        _log_share(text.count(b"!!") + text.count(b"??") + text.count(b".."), len(words)),
        _log_share(int(counts[127:].sum()), visible),
        _log_share(len(words) - len(distinct), visible),
        float(-(per_byte * np.log(per_byte)).sum()),
    ]


def statistics_of(texts: Iterable[str | None]) -> np.ndarray:
    """One row of statistics for each text; null counts as empty."""
    rows = [text_statistics((text or "").encode()) for text in texts]
    return np.array(rows, "f8").reshape(-1, len(FEATURES))


@dataclass(frozen=True)
class QualityModel:
    """Class means, Cholesky factors of the class covariances and log priors; class 1 is good text."""

    means: np.ndarray
    factors: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> QualityModel:
        """Fit from each class's row count, feature sums and sums of feature products.

        Without rows of both classes every text scores the share of class 1, or 0.5 without any row.
        """
        size = sums.shape[1]
        if counts.min() < 2:
            priors = (counts + 0.5) / (counts.sum() + 1) if counts.sum() else np.full(2, 0.5)
            return cls(np.zeros((2, size)), np.stack([np.eye(size)] * 2), np.log(priors))
        means = sums / counts[:, None]
        spread = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.tensordot(counts / counts.sum(), spread, 1)
        floor = np.eye(size) * (np.trace(pooled) / size + 1e-9)
        shrunk = (1 - POOLED - DIAGONAL) * spread + POOLED * pooled + DIAGONAL * floor
        return cls(means, np.linalg.cholesky(shrunk), np.log(counts / counts.sum()))

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1, from the difference of the two Mahalanobis log densities."""
        logs = []
        for mean, factor, prior in zip(self.means, self.factors, self.log_priors):
            scaled = np.linalg.solve(factor, (statistics - mean).T)
            logs.append(prior - np.log(np.diag(factor)).sum() - 0.5 * (scaled**2).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def with_statistics(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id`` and ``statistics`` of every row's whole text."""
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_shared()
        for batch in batches:
            measured = pa.array(list(statistics_of(batch.column(1).to_pylist())), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), measured], ["id", "statistics"])

    return named.mapInArrow(measure, f"id {named.schema['id'].dataType.simpleString()}, statistics array<double>")


def fit_quality(measured: DataFrame, labels: DataFrame, id_column: str, label_column: str) -> QualityModel:
    """Fit on all labelled rows; only sums over them reach the driver.

    Labels other than 0 and 1 are left out. An id with several labels counts once for each distinct one.
    """
    size = len(FEATURES)
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)").distinct()
    pairs = [(a, b) for a in range(size) for b in range(a, size)]
    value = F.col("statistics")
    sums = [F.sum(value[n]) for n in range(size)] + [F.sum(value[a] * value[b]) for a, b in pairs]
    counts, firsts, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for label, count, *found in measured.join(known, "id").groupBy("label").agg(F.count("*"), *sums).collect():
        counts[label], firsts[label] = count, found[:size]
        for (a, b), product in zip(pairs, found[size:]):
            products[label, a, b] = products[label, b, a] = product
    return QualityModel.from_moments(counts, firsts, products)


def score_texts(docs: DataFrame, text_column: str, model: QualityModel) -> DataFrame:
    """``docs`` as ``row``, a struct of all their columns, beside the ``score`` of the text."""

    @F.pandas_udf("double")
    def score(texts):
        return _series(model.score(statistics_of(texts)), texts)

    return docs.select(F.struct("*").alias("row"), score(F.col(text_column)).alias("score"))


def _series(values: np.ndarray, like):
    return type(like)(values, index=like.index)


def held_out(id_column: Column) -> Column:
    """Whether a row's label is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all of ``documents``, learnt from ``labels`` that are not held out.

    Every text is read once; its statistics are stored, and the fit and the scores read those.
    """
    measured = stored(with_statistics(documents(spark, base_dir), "doc_id", "text"), "text_statistics")
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = fit_quality(measured, labels, "doc_id", "quality")

    @F.pandas_udf("double")
    def score(statistics):
        return _series(model.score(np.stack(statistics.to_numpy())), statistics)

    scored = measured.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_texts(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.5 or more, with all their columns.

    The model is fitted on the labelled rows among ``docs``. Texts are scored where they are read, and none is shuffled.
    Null and empty texts are scored like others. Without labels every row stays.
    """
    measured = stored(with_statistics(docs, id_column, text_column), "text_statistics")
    model = fit_quality(measured, labels, id_column, label_column)
    return score_texts(docs, text_column, model).where("score >= 0.5").select("row.*")
