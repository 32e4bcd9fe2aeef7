"""Jobs of the offline sentiment classifier: labelled data, word index, vectors, training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.text import clean_post
from tidewell.operators import vocab as V
from tidewell.operators import wordvec as WV
from tidewell.operators.classifier import SentimentModel, evaluate, fit_classifier
from tidewell.operators.posts import dedupe_posts_by_id, filter_lang, resolve_text, tag_sentiment
from tidewell.operators.timeline import label_score, score_changes
from tidewell.plans.sql import SQL_CLEAN_TEXT, SQL_TOKENS
from tidewell.session import work_dir
from tidewell.sources.labeled import by_position, labeled_posts
from tidewell.sources.tables import read_table

VOCAB_SIZE = 25000
SPLIT_SEED = "42"


def read_labeled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with binary labels; neutral and unknown codes dropped, repeats kept."""
    return labeled_posts(by_position(read_table(spark, data_dir, "labeled_posts")))


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled row with the classifier's cleaned text."""
    df = by_position(read_table(spark, data_dir, "labeled_posts"))
    return df.select("id", "text", clean_post(F.col("text")).alias("clean_text"))


def split_labeled_posts(spark: SparkSession, data_dir: str, seed: str = SPLIT_SEED) -> DataFrame:
    """Each labelled post id assigned to train, test or unused by a seeded hash."""
    return V.split_ids(read_labeled_posts(spark, data_dir), seed)


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.with_split(read_labeled_posts(spark, data_dir), SPLIT_SEED).where(F.col("split") == "train")


def fit_post_vocabulary(spark: SparkSession, data_dir: str, size: int = VOCAB_SIZE) -> DataFrame:
    """Word index fitted on the raw text of the training rows."""
    return V.fit_vocabulary(_train_rows(spark, data_dir), size)


def encode_post_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row as its last 50 known word indices, left-padded with zeros."""
    vocab = fit_post_vocabulary(spark, data_dir)
    rows = read_labeled_posts(spark, data_dir)
    return V.encode_sequences(rows, vocab).select("id", "text", "label", "seq")


def _parsed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return WV.parse_vector_lines(read_table(spark, data_dir, "word_vectors"))


def parse_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-to-vector table from valid lines; malformed lines go to a reject folder."""
    parsed = _parsed_vectors(spark, data_dir)
    WV.rejected_lines(parsed).write.mode("overwrite").parquet(work_dir(spark, "word_vector_rejects"))
    return WV.word_vectors(parsed)


def embedding_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 50-value vector per vocabulary index; zeros for padding and words without a vector."""
    return WV.embedding_matrix(fit_post_vocabulary(spark, data_dir), WV.word_vectors(_parsed_vectors(spark, data_dir)))


def train_model(spark: SparkSession, data_dir: str, use_vectors: bool = False) -> tuple[SentimentModel, DataFrame]:
    """Fit vocabulary and classifier on the train split; returns the model and scored train/test rows.

    With ``use_vectors`` the features also hold the mean pretrained word vector
    (from the word-vector table through the embedding matrix).
    """
    rows = V.with_split(read_labeled_posts(spark, data_dir), SPLIT_SEED).where(F.col("split") != "unused")
    if rows.where(F.col("split") == "train").isEmpty():
        raise ValueError("no labelled rows fall in the training split; nothing to fit")
    vocab = V.fit_vocabulary(rows.where(F.col("split") == "train"), VOCAB_SIZE)
    vocab = vocab.select("word", "idx").checkpoint(eager=True)
    matrix = None
    if use_vectors:
        vectors = WV.word_vectors(_parsed_vectors(spark, data_dir))
        matrix = WV.embedding_matrix(vocab, vectors).select("idx", "vector").checkpoint(eager=True)
    encoded = V.encode_sequences(rows, vocab).checkpoint(eager=True)
    pipeline = fit_classifier(encoded.where(F.col("split") == "train"), VOCAB_SIZE - 1, matrix=matrix)
    model = SentimentModel(vocab, pipeline, matrix=matrix)
    return model, model.score_encoded(encoded)


def train_sentiment_classifier(spark: SparkSession, data_dir: str, use_vectors: bool = False) -> DataFrame:
    """Offline training job: split, fit word index and classifier, evaluate, save and verify reload.

    Writes the model with its vocabulary and the evaluation rows under the
    checkpoint root; raises if the reloaded model scores differ from the fitted one.
    """
    model, scored = train_model(spark, data_dir, use_vectors)
    base = work_dir(spark, "sentiment_model")
    model.save(f"{base}/model")
    reloaded = SentimentModel.load(spark, f"{base}/model")
    check = scored.select("id", "text", "split", "sentiment").distinct()
    again = reloaded.score(check.select("id", "text", "split"), out="again")
    diffs = check.join(again, ["id", "text", "split"]).where(F.abs(F.col("sentiment") - F.col("again")) > 0).count()
    if diffs:
        raise RuntimeError(f"reloaded model scores differ on {diffs} rows")
    result = evaluate(scored).select("split", "n_rows", "accuracy", "log_loss")
    result.write.mode("overwrite").parquet(f"{base}/evaluation")
    return spark.read.parquet(f"{base}/evaluation")


def english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """English deliveries reduced to one row per post id with the resolved text."""
    raw = read_table(spark, data_dir, "raw_posts")
    en = filter_lang(raw, "en").select("id", resolve_text(raw).alias("text"))
    return dedupe_posts_by_id(en, ["text"])


def score_posts_batch(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Scores each distinct English post with the saved classifier at ``model_path``.

    Without a path, one is trained on the labelled file and saved first.
    """
    if model_path is None:
        model_path = work_dir(spark, "batch_model")
        train_model(spark, data_dir)[0].save(model_path)
    scored = SentimentModel.load(spark, model_path).score(english_posts(spark, data_dir))
    label, score = label_score(F.col("sentiment"))
    return scored.select("id", "sentiment", label.alias("label"), score.alias("score"))


def hashtag_sentiment(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Posts and mean score per hour and hashtag of the English feed, by default with a newly trained classifier."""
    return tag_sentiment(read_table(spark, data_dir, "raw_posts"), model or train_model(spark, data_dir)[0])


def rescore_stored_posts(spark: SparkSession, data_dir: str, model=None, out: str | None = None) -> DataFrame:
    """Score all stored posts again and show per hour how far the new scores depart from the stored ones.

    ``model`` is a ``SentimentModel``, a caller's own model in a ``BatchPredictor``, or by default a newly
    trained classifier. The posts with their new scores go to a table of their own at ``out``; the stored table stays as it is.
    Rows stored twice count once; a post stored with two scores counts twice.
    """
    base = work_dir(spark, "rescored")
    stored = read_table(spark, data_dir, "scored_posts")
    model = model or train_model(spark, data_dir)[0]
    model.score(stored.distinct(), out="new_sentiment").write.parquet(f"{base}/both")
    both = spark.read.parquet(f"{base}/both")
    both.withColumn("sentiment", F.col("new_sentiment")).select(*stored.columns).write.parquet(out or f"{base}/posts")
    return score_changes(both)


# SQL statements of what these jobs return (DuckDB dialect, tables as views under their names), used in tests.
READ_LABELED_POSTS_SQL = """
SELECT id, text, CASE sentiment WHEN 0 THEN 0 WHEN 4 THEN 1 END AS label
FROM labeled_posts WHERE sentiment IN (0, 4)
"""

SPLIT_LABELED_POSTS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM labeled_posts WHERE sentiment IN (0, 4)),
u AS (SELECT id, ('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 AS u FROM ids)
SELECT id, CASE WHEN u < 0.675 THEN 'train' WHEN u < 0.9 THEN 'test' ELSE 'unused' END AS split FROM u
"""

CLEAN_POST_TEXT_SQL = f"SELECT id, text, {SQL_CLEAN_TEXT} AS clean_text FROM labeled_posts"

_SQL_VOCAB = f"""
rows AS (SELECT id, text, CASE sentiment WHEN 0 THEN 0 WHEN 4 THEN 1 END AS label FROM labeled_posts
         WHERE sentiment IN (0, 4)),
train AS (SELECT * FROM rows
          WHERE ('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.675),
tk AS (SELECT id, text, {SQL_TOKENS.format(src="text")} AS toks FROM train),
occ AS (SELECT id, text, generate_subscripts(toks, 1) AS pos, unnest(toks) AS word FROM tk),
cnt AS (SELECT word, count(*) AS count, min((id, text, pos)) AS first FROM occ GROUP BY word),
vocab AS (SELECT word, row_number() OVER (ORDER BY count DESC, first ASC)::INT AS idx, count FROM cnt
          ORDER BY count DESC, first ASC LIMIT 24999)
"""

FIT_POST_VOCABULARY_SQL = "WITH " + _SQL_VOCAB + "SELECT word, idx, count FROM vocab"

ENCODE_POST_SEQUENCES_SQL = "WITH " + _SQL_VOCAB + f""",
enc AS (SELECT id, text, label, {SQL_TOKENS.format(src=SQL_CLEAN_TEXT)} AS toks FROM rows),
m AS (SELECT map(list(word), list(idx)) AS m FROM vocab),
ids AS (SELECT id, text, label, list_filter(list_transform(toks, lambda x: m[x]), lambda v: v IS NOT NULL) AS ids
        FROM enc, m)
SELECT id, text, label,
       (list_transform(range(50), lambda i: 0) || ids)[len(ids) + 1:len(ids) + 50] AS seq
FROM ids
"""

_SQL_VECTORS = """
parts AS (SELECT line_no, string_split(line, ' ') AS p FROM word_vectors),
parsed AS (SELECT line_no, p[1] AS word, list_transform(p[2:], lambda x: TRY_CAST(x AS FLOAT)) AS v FROM parts),
ok AS (SELECT * FROM parsed WHERE len(v) = 50 AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL))
                                  AND word IS NOT NULL),
vec AS (SELECT word, arg_max(v, line_no) AS vector FROM ok GROUP BY word)
"""

PARSE_WORD_VECTORS_SQL = "WITH " + _SQL_VECTORS + "SELECT word, vector FROM vec"

EMBEDDING_MATRIX_SQL = "WITH " + _SQL_VOCAB + "," + _SQL_VECTORS + """,
ix AS (SELECT unnest(range(0, (SELECT coalesce(max(idx), 0) FROM vocab) + 1))::INT AS idx)
SELECT ix.idx, coalesce(vec.vector, list_transform(range(50), lambda i: 0.0::FLOAT)) AS vector,
       vec.vector IS NOT NULL AND ix.idx > 0 AS found
FROM ix LEFT JOIN vocab ON vocab.idx = ix.idx LEFT JOIN vec ON vec.word = vocab.word
"""


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split (train, test): rows by true label and predicted label (probability > 0.5)."""
    _, scored = train_model(spark, data_dir)
    predicted = (F.col("sentiment") > 0.5).cast("int")
    return scored.groupBy("split", F.col("label"), predicted.alias("predicted")).agg(F.count(F.lit(1)).alias("rows"))
