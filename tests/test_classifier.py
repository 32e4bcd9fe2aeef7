"""The offline classifier: held-out accuracy beats the majority class; reload keeps scores."""

from pyspark.sql import functions as F

from tidewell.operators.classifier import SentimentModel, evaluate
from tidewell.operators.vocab import with_split
from tidewell.plans import classifier


def test_heldout_accuracy_beats_majority(spark, sf001, tmp_path):
    evaluation = {r.split: r for r in classifier.train_sentiment_classifier(spark, sf001).collect()}
    assert set(evaluation) == {"train", "test"}
    rows = with_split(classifier.read_labeled_posts(spark, sf001), "42").where(F.col("split") == "test")
    share = rows.agg(F.avg("label")).first()[0]
    majority = max(share, 1 - share)
    assert evaluation["test"].n_rows == rows.count()
    assert evaluation["test"].accuracy > majority


def test_saved_model_scores_match(spark, sf001, tmp_path):
    model, _ = classifier.train_model(spark, sf001)
    texts = spark.createDataFrame([("What a dull rainy evening",), ("such a lovely finale",), ("",), (None,)], "text string")
    before = {r.text: r.sentiment for r in model.score(texts).collect()}
    model.save(str(tmp_path / "m"))
    after = {r.text: r.sentiment for r in SentimentModel.load(spark, str(tmp_path / "m")).score(texts).collect()}
    assert before == after
    assert all(0.0 <= v <= 1.0 for v in before.values() if v is not None)


def test_classifier_with_word_vectors_round_trips(spark, sf001, tmp_path):
    model, scored = classifier.train_model(spark, sf001, use_vectors=True)
    evaluation = {r.split: r for r in evaluate(scored).collect()}
    assert set(evaluation) == {"train", "test"}
    texts = spark.createDataFrame([("such a lovely finale",), ("awful boring mess",)], "text string")
    before = {r.text: r.sentiment for r in model.score(texts).collect()}
    model.save(str(tmp_path / "mv"))
    after = {r.text: r.sentiment for r in SentimentModel.load(spark, str(tmp_path / "mv")).score(texts).collect()}
    assert before == after


def test_confusion_matches_evaluation(spark, sf001):
    conf = classifier.classifier_confusion(spark, sf001).collect()
    evaluation = {r.split: r for r in classifier.train_sentiment_classifier(spark, sf001).collect()}
    for split in ("train", "test"):
        rows = [r for r in conf if r.split == split]
        total = sum(r.rows for r in rows)
        hits = sum(r.rows for r in rows if r.label == r.predicted)
        assert total == evaluation[split].n_rows
        assert abs(hits / total - evaluation[split].accuracy) < 1e-12
