"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics. Spark sums the vectors and
their products by class; from these small sums come class means and covariances, shrunk
towards the pooled covariance and its diagonal. A text's score compares its Mahalanobis
log-densities under both classes, using Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.common import stage, texts

STATISTICS = ("symbols", "marks", "upper", "digits", "spaces", "word_length", "distinct_words", "distinct_pairs",
              "distinct_lines", "top_word", "odd_ends", "other_bytes")
LIMIT = 8.0  # standardised statistics are held within this many deviations


def _byte_classes() -> np.ndarray:
    """Which bytes count as symbols, marks, upper-case letters, digits, white space and non-ASCII."""
    classes = np.zeros((256, 6))
    for column, members in enumerate((b"#*$%&|<>{}[]~^_=+/\\@", b"!?;:", bytes(range(65, 91)), b"0123456789",
                                      b" \t\n\x0b\x0c\r", bytes(range(128, 256)))):
        classes[list(members), column] = 1
    return classes


BYTE_CLASSES = _byte_classes()
PAD_WORDS = 30
PAD_BYTES = PAD_WORDS * np.array([0, 0, 0.15, 0, 1, 0])  # capitals and spaces of ordinary words


def statistics(text: str) -> np.ndarray:
    """The transformed statistics of one text.

    Ratios over a few words say little, so each text counts as if PAD_WORDS ordinary
    words stood beside it; an empty text looks like ordinary prose.
    """
    data = text.encode("utf-8", "replace")
    counted = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ BYTE_CLASSES
    symbols, marks, upper, digits, spaces, other = (counted + PAD_BYTES) / (len(data) + 6 * PAD_WORDS)
    words = text.split()
    n = len(words) + PAD_WORDS
    lines = [line for line in text.split("\n") if line.strip()]
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    pairs = len(set(zip(words, words[1:], strict=False))) + PAD_WORDS
    odd_ends = sum(not w[-1].isalnum() and w[-1] not in ".,;:!?\"')" for w in words)
    # distinct words fall with length in ordinary prose, roughly as a power of it
    distinct = np.log((len(counts) + 0.8 * PAD_WORDS) / n ** 0.85)
    return np.array([
        np.sqrt(symbols), np.sqrt(marks), np.sqrt(upper), np.sqrt(digits), spaces,
        np.log((len(data) + 6 * PAD_WORDS) / n), distinct, pairs / n, (len(set(lines)) + 3) / (len(lines) + 3),
        np.sqrt((max(counts.values(), default=0) + 1) / n), np.sqrt(odd_ends / n), np.sqrt(other)])


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x): the statistics of every whole text; a null text is an empty one."""
    def run(batches):
        for batch in batches:
            x = [statistics(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    return texts(docs).mapInArrow(run, "doc_id long, x array<double>")


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and log-normalisers over standardised statistics."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        z = np.clip((x - self.centre) / self.scale, -LIMIT, LIMIT)
        density = [offset - 0.5 * (((z - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(labelled: DataFrame, to_pooled: float = 0.3, to_diagonal: float = 0.1) -> Discriminant:
    """Fit on (x, label) rows with labels 0 and 1; both must occur.

    ``to_pooled`` shrinks each class covariance towards the pooled one, ``to_diagonal``
    the result towards its diagonal. Rows with a null label are left out.
    """
    d = len(STATISTICS)
    rows = labelled.where("label in (0, 1)")
    x = F.col("x")
    first = rows.agg(F.count("*"), *[F.avg(x[i]) for i in range(d)], *[F.stddev_pop(x[i]) for i in range(d)]).first()
    if not first[0]:
        raise ValueError("no labelled documents to learn from")
    centre, scale = np.array(first[1:d + 1], float), np.maximum(np.array(first[d + 1:], float), 1e-6)
    z = F.transform("x", lambda v, i: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), (
        v - F.element_at(F.lit(centre.tolist()), i + 1)) / F.element_at(F.lit(scale.tolist()), i + 1))))
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = rows.select("label", z.alias("z")).groupBy("label").agg(
        F.count("*"), *[F.sum(F.col("z")[i]) for i in range(d)],
        *[F.sum(F.col("z")[i] * F.col("z")[j]) for i, j in pairs]).collect()  # two rows
    found = {row[0]: np.array(row[1:], float) for row in sums}
    if set(found) != {0, 1}:
        raise ValueError("both labels must occur among the labelled documents")
    counts = np.array([found[k][0] for k in (0, 1)])
    means = np.array([found[k][1:d + 1] / found[k][0] for k in (0, 1)])
    own = np.zeros((2, d, d))
    for k in (0, 1):
        for (i, j), total in zip(pairs, found[k][d + 1:], strict=True):
            own[k, i, j] = own[k, j, i] = total / counts[k] - means[k, i] * means[k, j]
    pooled = np.tensordot(counts / counts.sum(), own, 1)
    factors, offsets = [], []
    for k in (0, 1):
        cov = (1 - to_pooled) * own[k] + to_pooled * pooled
        cov = (1 - to_diagonal) * cov + to_diagonal * np.diag(np.diag(cov)) + 1e-3 * np.eye(d)
        lower = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(centre, scale, means, np.array(factors), np.array(offsets))


def score(measured: DataFrame, model: Discriminant) -> DataFrame:
    """(doc_id, score) for (doc_id, x) rows."""
    def run(batches):
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    return measured.select("doc_id", "x").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id", folds: int = 5):
    """True for documents whose label is never learnt from: one fold of a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(True))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: (doc_id, held_out, score), for labels (doc_id, label).

    Learns from the labelled documents outside the held-out fold. Rows with a null doc_id
    are scored but never learnt from, repeated rows count as often as they occur; an
    empty table has no scores, and needs no labels.
    """
    measured = stage(docs.sparkSession, document_statistics(docs), "statistics")
    if measured.isEmpty():
        return measured.select("doc_id", held_out().alias("held_out"), F.lit(0.0).alias("score"))
    learnt = measured.where(~held_out()).join(labels.select("doc_id", "label"), "doc_id").select("x", "label")
    return score(measured, fit(learnt)).select("doc_id", held_out().alias("held_out"), "score")
