"""Jobs compared with SQL statements of their results, run by DuckDB over the same Parquet tables."""

import datetime as dt
import math

import duckdb
import pytest

from pyspark.sql import Row

from tidewell.plans import bus, corpus, images, posts, runs, sentiment

# Jobs whose results are empty below a corpus size (df >= 30): also compared at sf0.1.
LARGE_CASES = [
    ("prune_dictionary", corpus.prune_dictionary, corpus.PRUNE_DICTIONARY_SQL),
    ("bag_of_words", corpus.bag_of_words, corpus.BAG_OF_WORDS_SQL),
    ("tfidf_weights", corpus.tfidf_weights, corpus.TFIDF_WEIGHTS_SQL),
    ("similar_films", corpus.similar_films, corpus.SIMILAR_FILMS_SQL),
    ("vocab_coverage", corpus.vocab_coverage, corpus.VOCAB_COVERAGE_SQL),
]

TABLES = ("scored_posts", "scored_arrivals", "word_lemmas", "raw_posts", "labeled_posts", "subtitle_assets", "run_histories", "epoch_logs",
          "images", "subtitle_files", "word_vectors", "post_messages", "listing_pages", "title_catalog")


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _compare(spark, data_dir, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = job(spark, data_dir).collect()
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("name,job,sql", LARGE_CASES, ids=[c[0] for c in LARGE_CASES])
def test_corpus_job_matches_sql_at_scale(spark, data_root, name, job, sql):
    _compare(spark, f"{data_root}/sf0.1", job, sql)
