"""Binary sentiment classifier over the word-index sequences.

Features: counts of the known word indices in the (last-50, left-padded)
sequence, as a sparse vector built JVM-side by a ``CountVectorizerModel`` whose
vocabulary is the index numbers themselves; optionally also the mean of the
pretrained vectors of those words (the embedding matrix). Model: MLlib logistic
regression. The vocabulary, the embedding matrix (when used) and the fitted
pipeline are saved together, so serving encodes exactly as training did.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidewell.operators.vocab import encode_sequences, word_numbers

MAXLEN = 50
PROB_CLIP = 1e-7


def _index_terms(seq_col: str = "seq"):
    return F.transform(F.filter(F.col(seq_col), lambda x: x > 0), lambda x: x.cast("string"))


def with_mean_vectors(encoded: DataFrame, matrix: DataFrame, seq_col: str = "seq", out: str = "_emb") -> DataFrame:
    """Adds the mean embedding of the sequence's known words (zeros when there are none).

    The matrix (one row per index, bounded by the vocabulary cap) is a scalar
    subquery array computed once, so a lookup is an O(1) array index, not a join.
    """
    rows = matrix.agg(F.transform(F.array_sort(F.collect_list(F.struct("idx", "vector"))),
                                  lambda r: r["vector"])).scalar()
    joined = encoded.withColumn("_m", rows)
    dim = F.size(F.get(F.col("_m"), 0))
    vecs = F.transform(F.filter(F.col(seq_col), lambda i: i > 0), lambda i: F.get(F.col("_m"), i))
    zeros = F.array_repeat(F.lit(0.0), dim)
    total = F.aggregate(vecs, zeros, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))
    n = F.greatest(F.size(vecs), F.lit(1))
    return joined.withColumn(out, array_to_vector(F.transform(total, lambda x: x / n))).drop("_m")


@dataclass
class SentimentModel:
    vocab: DataFrame
    pipeline: PipelineModel
    maxlen: int = MAXLEN
    matrix: DataFrame | None = None

    @cached_property
    def numbers(self) -> dict[str, int]:
        """The word index, read once however many batches are scored."""
        return word_numbers(self.vocab)

    def encode(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        return encode_sequences(df, self.numbers, self.maxlen, text_col=text_col)

    def score_encoded(self, encoded: DataFrame, out: str = "sentiment") -> DataFrame:
        with_terms = encoded.withColumn("_terms", _index_terms())
        if self.matrix is not None:
            with_terms = with_mean_vectors(with_terms, self.matrix)
        scored = self.pipeline.transform(with_terms)
        return scored.withColumn(out, vector_to_array("probability")[1]).drop(
            "_terms", "_features", "_counts", "_emb", "rawPrediction", "probability", "prediction"
        )

    def score(self, df: DataFrame, text_col: str = "text", out: str = "sentiment") -> DataFrame:
        """Adds the positive-class probability; a text with no known word still gets a score."""
        return self.score_encoded(self.encode(df, text_col), out).drop("seq")

    def save(self, path: str) -> None:
        self.vocab.write.mode("overwrite").parquet(f"{path}/vocabulary")
        if self.matrix is not None:
            self.matrix.write.mode("overwrite").parquet(f"{path}/embedding_matrix")
        self.pipeline.write().overwrite().save(f"{path}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, path: str, maxlen: int = MAXLEN) -> "SentimentModel":
        from tidewell.sources.tables import stage_exists

        matrix = spark.read.parquet(f"{path}/embedding_matrix") if stage_exists(spark, f"{path}/embedding_matrix") else None
        return cls(spark.read.parquet(f"{path}/vocabulary"), PipelineModel.load(f"{path}/pipeline"), maxlen, matrix)


def fit_classifier(encoded_train: DataFrame, vocab_size: int, reg: float = 0.01, max_iter: int = 100,
                   matrix: DataFrame | None = None) -> PipelineModel:
    """Fit counts-of-indices (plus mean word vectors when ``matrix`` is given) -> logistic
    regression on rows with ``seq`` and ``label``."""
    counts_col = "_counts" if matrix is not None else "_features"
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(1, vocab_size + 1)], inputCol="_terms", outputCol=counts_col
    )
    stages = [vectorizer]
    train = encoded_train.withColumn("_terms", _index_terms())
    if matrix is not None:
        train = with_mean_vectors(train, matrix)
        stages.append(VectorAssembler(inputCols=["_counts", "_emb"], outputCol="_features"))
    lr = LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg, maxIter=max_iter,
                            elasticNetParam=0.0)
    return Pipeline(stages=stages + [lr]).fit(train)


def evaluate(scored: DataFrame, group_col: str = "split", prob: str = "sentiment", label: str = "label") -> DataFrame:
    """Rows, accuracy (probability > 0.5 as positive) and clipped binary cross-entropy per group."""
    p = F.least(F.greatest(F.col(prob), F.lit(PROB_CLIP)), F.lit(1 - PROB_CLIP))
    hit = ((F.col(prob) > 0.5).cast("int") == F.col(label)).cast("double")
    ll = -(F.col(label) * F.log(p) + (1 - F.col(label)) * F.log(1 - p))
    return scored.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(hit).alias("accuracy"), F.avg(ll).alias("log_loss")
    )


@dataclass
class BatchPredictor:
    """A caller's own model in place of a ``SentimentModel``, for tables and streams alike.

    ``load`` runs once in each Python worker and returns the function that gives an array of texts their
    probabilities of being positive. A null text is scored like an empty one.
    """

    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    batch_size: int = 1000

    def score(self, df: DataFrame, text_col: str = "text", out: str = "sentiment") -> DataFrame:
        predict = predict_batch_udf(self.load, return_type=DoubleType(), batch_size=self.batch_size)
        return df.withColumn(out, predict(F.coalesce(F.col(text_col), F.lit(""))))
