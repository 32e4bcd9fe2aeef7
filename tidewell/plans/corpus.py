"""Jobs over the subtitle corpus: cleaning, tokens, dictionary, TF-IDF, topics, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.functions.hashing import md5_text_u32
from tidewell.operators import corpus as C
from tidewell.operators import topics as TP
from tidewell.operators.neighbours import nearest_documents
from tidewell.operators.subtitles import clean_subtitle_files as _clean
from tidewell.sources.tables import read_table

# Probe words checked against the pruned dictionary.
COVERAGE_PROBES = ("the", "love", "hate", "queen", "night", "wow", "merpelri", "snow")
# Person names removed before topic modelling (lower-case).
PERSON_NAMES = ("niko", "ada", "tomas", "vell")
N_CLUSTERS = 7


def clean_subtitle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subtitle file as one line of running dialogue, keyed by catalog id."""
    return _clean(read_table(spark, data_dir, "subtitle_files"))


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_subtitle_files(spark, data_dir)


def _n_docs(docs: DataFrame) -> DataFrame:
    return docs.agg(F.count(F.lit(1)).alias("n"))


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tokens of each cleaned document with their 1-based positions."""
    return C.document_tokens(_docs(spark, data_dir))


def prune_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in 30..N/2 documents, the 1,500 most frequent, ranked."""
    docs = _docs(spark, data_dir)
    return C.prune_dictionary(C.document_tokens(docs), _n_docs(docs))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-term counts per document."""
    docs = _docs(spark, data_dir)
    return C.bag_of_words_pruned(C.document_tokens(docs), _n_docs(docs))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF per document and term (df window, no cap)."""
    docs = _docs(spark, data_dir)
    return C.tfidf(C.document_tokens(docs), _n_docs(docs))


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five films with the most similar dialogue to each film's."""
    return nearest_documents(tfidf_weights(spark, data_dir).checkpoint(), "catalog_id", 5)


def vocab_coverage(spark: SparkSession, data_dir: str, probes=COVERAGE_PROBES) -> DataFrame:
    """Whether each probe word survived dictionary pruning, with its document frequency."""
    docs = _docs(spark, data_dir)
    tokens = C.document_tokens(docs)
    probe_df = spark.createDataFrame([(p,) for p in probes], "probe STRING")
    return C.vocab_coverage(probe_df, C.prune_dictionary(tokens, _n_docs(docs)), tokens)


def drop_person_names(spark: SparkSession, data_dir: str, names=PERSON_NAMES) -> DataFrame:
    """Corpus tokens without person names (positions unchanged)."""
    return C.drop_tokens(corpus_tokens(spark, data_dir), names)


_MIXTURE_SCHEMA = "catalog_id STRING, topics ARRAY<DOUBLE>, top_topic INT"


def _fitted_tfidf_lda(spark: SparkSession, data_dir: str):
    vecs = TP.term_vectors(tfidf_weights(spark, data_dir))
    return vecs, TP.fit_lda(vecs.vectors, k=6, max_iter=10, seed=0) if vecs.size else None


def lda_topics_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-topic online LDA on TF-IDF weights (10 passes, seed 0): mixture per document.

    A corpus with no term in the document-frequency window has no weights and no rows.
    """
    vecs, model = _fitted_tfidf_lda(spark, data_dir)
    if model is None:
        return spark.createDataFrame([], _MIXTURE_SCHEMA)
    return TP.topic_mixtures(model, vecs.vectors)


def topic_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten heaviest terms of each TF-IDF topic."""
    vecs, model = _fitted_tfidf_lda(spark, data_dir)
    if model is None:
        return spark.createDataFrame([], "topic INT, rank INT, term STRING, weight DOUBLE")
    return TP.topic_top_terms(model, vecs.terms, 10)


def lda_topics_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-topic LDA on raw counts of unpruned tokens, two passes."""
    counts = C.term_counts(corpus_tokens(spark, data_dir)).select("catalog_id", "term", F.col("tf").cast("double").alias("weight"))
    vecs = TP.term_vectors(counts.checkpoint())
    if not vecs.size:
        return spark.createDataFrame([], _MIXTURE_SCHEMA)
    return TP.topic_mixtures(TP.fit_lda(vecs.vectors, k=6, max_iter=2, seed=0), vecs.vectors)


def cluster_documents(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    """K-means (k = 7, seeded) on TF-IDF vectors; ``names`` by cluster id, by default each centre's heaviest term."""
    vecs = TP.term_vectors(tfidf_weights(spark, data_dir))
    if not vecs.size:
        return spark.createDataFrame([], "catalog_id STRING, cluster INT, cluster_name STRING")
    model = TP.fit_kmeans(vecs.vectors, k=N_CLUSTERS, max_iter=1000, seed=7)
    if names is None:
        heaviest = [int(centre.argmax()) for centre in model.clusterCenters()]
        found = {r.term_index: r.term for r in vecs.terms.where(F.col("term_index").isin(heaviest)).collect()}
        names = [found[i] for i in heaviest]
    return TP.name_clusters(model.transform(vecs.vectors), names)


def project_documents_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D principal-component coordinates of each document's TF-IDF vector over the dictionary.

    Documents whose terms are all outside the dictionary stay, as vectors of zeros.
    """
    weights = tfidf_weights(spark, data_dir).checkpoint()
    terms = prune_dictionary(spark, data_dir).select("term", F.lit(True).alias("kept"))
    kept = weights.join(F.broadcast(terms), "term", "left")  # at most 1,500 terms
    anchor = kept.where("kept").agg(F.min("term")).first()[0]
    if anchor is None:
        return spark.createDataFrame([], "catalog_id STRING, x DOUBLE, y DOUBLE")
    rows = kept.select("catalog_id", F.when(F.col("kept"), F.col("term")).otherwise(anchor).alias("term"),
                       F.when(F.col("kept"), F.col("weight")).otherwise(0.0).alias("weight"))
    return TP.project_2d(TP.term_vectors(rows.groupBy("catalog_id", "term").agg(F.sum("weight").alias("weight"))).vectors)


def hashed_clusters(docs: DataFrame, k: int = N_CLUSTERS) -> DataFrame:
    """Cluster id per document from md5 of its catalog id (first 8 hex digits) modulo k."""
    return docs.withColumn("cluster", (md5_text_u32(F.col("catalog_id")) % k).cast("int"))


def cluster_members(spark: SparkSession, data_dir: str, sample: int = 10) -> DataFrame:
    """Per cluster: member count and the first ``sample`` catalog ids in ascending order.

    The sample is a per-cluster top-k (row_number <= k), which Spark evaluates
    with a partial window group limit before the shuffle, so a large cluster
    never moves more than k rows per map partition.
    """
    docs = hashed_clusters(_docs(spark, data_dir)).select("cluster", "catalog_id")
    counts = docs.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    rn = F.row_number().over(Window.partitionBy("cluster").orderBy("catalog_id"))
    firsts = docs.withColumn("_rn", rn).where(F.col("_rn") <= sample)
    samples = firsts.groupBy("cluster").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rn", "catalog_id"))), lambda s: s["catalog_id"]).alias("sample")
    )
    return counts.join(samples, "cluster").select("cluster", "members", "sample")


def concat_cluster_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster, its documents' lower-cased texts in catalog-id order joined by spaces.

    The output is by definition one row per cluster holding the whole cluster's
    text; it is meant for corpora whose clusters fit in one row. The character
    model jobs work per document instead and do not need it.
    """
    docs = hashed_clusters(_docs(spark, data_dir))
    parts = docs.groupBy("cluster").agg(
        F.array_sort(F.collect_list(F.struct("catalog_id", F.lower("text").alias("t")))).alias("_p")
    )
    return parts.select("cluster", F.array_join(F.transform("_p", lambda s: s["t"]), " ").alias("text"))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and subtitle tokens with lemmas from a corpus-derived lemma table.

    Title lemmas are lower-cased; subtitle lemmas keep the token's case when no
    rule applies. The lemma table is built from the words of both sources.
    """
    from tidewell.plans.titles import title_table

    titles = title_table(read_table(spark, data_dir, "listing_pages")).select(
        F.col("title_id").cast("string").alias("doc_id"), "title")
    title_tokens = titles.select("doc_id", F.posexplode(F.regexp_extract_all("title", F.lit("([A-Za-z]+)"), 1))
                                 .alias("pos", "token"))
    docs = _docs(spark, data_dir)
    sub_tokens = docs.select(F.col("catalog_id").alias("doc_id"),
                             F.posexplode(F.regexp_extract_all("text", F.lit("([A-Za-z]+)"), 1)).alias("pos", "token"))
    words = title_tokens.select(F.lower("token").alias("word")).unionByName(sub_tokens.select(F.lower("token").alias("word")))
    lemmas = C.lemma_table(words)
    t = C.lemmatize(title_tokens, lemmas, lower=True).withColumn("source", F.lit("title"))
    s = C.lemmatize(sub_tokens, lemmas, lower=False).withColumn("source", F.lit("subtitle"))
    return t.unionByName(s).select("source", "doc_id", (F.col("pos") + 1).cast("int").alias("pos"), "token", "lemma")


# SQL statements of what these jobs return (DuckDB dialect, tables as views under their names), used in tests.
CLUSTER_MEMBERS_SQL = """
WITH d AS (SELECT regexp_replace(file_name, '[.]srt$', '') AS catalog_id FROM subtitle_files),
c AS (SELECT catalog_id, (('0x' || substr(md5(catalog_id), 1, 8))::UBIGINT % 7)::INT AS cluster FROM d)
SELECT cluster, count(*) AS members, (list(catalog_id ORDER BY catalog_id))[1:10] AS sample FROM c GROUP BY cluster
"""

_SQL_STOP_WORDS = ", ".join("'" + w.replace("'", "''") + "'" for w in C.ENGLISH_STOP_WORDS)

# The subtitle cleaning steps, line by line, as DuckDB list functions.
_CLEAN_DOCS = """
f AS (SELECT regexp_replace(file_name, '[.]srt$', '') AS catalog_id,
             replace(content, chr(13) || chr(10), chr(10)) AS t FROM subtitle_files),
s AS (SELECT catalog_id, t, string_split(t, chr(10)) AS pieces FROM f),
l0 AS (SELECT catalog_id, CASE WHEN suffix(t, chr(10)) THEN pieces[1:len(pieces) - 1] ELSE pieces END AS ls FROM s),
l1 AS (SELECT catalog_id, list_transform(ls, lambda x: regexp_replace(x, '^[ -]+|[ -]+$', '', 'g')) AS ls FROM l0),
l2 AS (SELECT catalog_id, list_transform(ls, lambda x: replace(replace(x, '<i>', ''), '</i>', '')) AS ls FROM l1),
l3 AS (SELECT catalog_id, list_transform(ls, lambda x: CASE WHEN upper(x) = x AND lower(x) <> x THEN lower(x) ELSE x END)
              AS ls FROM l2),
l4 AS (SELECT catalog_id, list_filter(ls, lambda x: NOT (regexp_matches(x, '^[0-9]+$')
                                                   OR (strlen(x) - strlen(replace(x, ' --> ', ''))) = 5)) AS ls FROM l3),
l5 AS (SELECT catalog_id, list_transform(ls, lambda x: CASE WHEN starts_with(x, '...') THEN
              CASE WHEN length(x) > 4 THEN lower(substr(x, 5, 1)) || substr(x, 6) ELSE '' END ELSE x END) AS ls FROM l4),
l6 AS (SELECT catalog_id, list_transform(ls, lambda x: CASE WHEN suffix(x, '...')
              THEN regexp_replace(x, '^[.]+|[.]+$', '', 'g') ELSE x END) AS ls FROM l5),
l7 AS (SELECT catalog_id, list_transform(ls, lambda x: regexp_replace(x, '\\[\\S+\\]:', '', 'g')) AS ls FROM l6),
clean AS (SELECT catalog_id, replace(replace(array_to_string(ls, ' '), '  ', ' '), '  ', ' ') AS text FROM l7)
"""

_TOKENS = _CLEAN_DOCS + f""",
tt AS (SELECT catalog_id, list_filter(regexp_extract_all(lower(text), '[a-z]+'),
                                      lambda x: length(x) >= 2 AND NOT list_contains([{_SQL_STOP_WORDS}], x)) AS toks
       FROM clean),
tok AS (SELECT catalog_id, generate_subscripts(toks, 1)::INT AS pos, unnest(toks) AS token FROM tt),
n AS (SELECT count(*) AS n FROM clean),
dfs AS (SELECT token AS term, count(DISTINCT catalog_id) AS df FROM tok GROUP BY token),
win AS (SELECT term, df, n FROM dfs, n WHERE df >= 30 AND df <= 0.5 * n),
dict AS (SELECT term, (row_number() OVER (ORDER BY df DESC, term ASC) - 1)::INT AS term_id, df
         FROM win ORDER BY df DESC, term ASC LIMIT 1500)
"""

CLEAN_SUBTITLE_FILES_SQL = "WITH " + _CLEAN_DOCS + "SELECT catalog_id, text FROM clean"

CORPUS_TOKENS_SQL = "WITH " + _TOKENS + "SELECT catalog_id, pos, token FROM tok"

PRUNE_DICTIONARY_SQL = "WITH " + _TOKENS + "SELECT term, term_id, df FROM dict"

BAG_OF_WORDS_SQL = "WITH " + _TOKENS + """
SELECT catalog_id, token AS term, count(*) AS count FROM tok JOIN dict ON tok.token = dict.term GROUP BY 1, 2
"""

TFIDF_WEIGHTS_SQL = "WITH " + _TOKENS + """,
k AS (SELECT term, ln((1 + n) / (1 + df)) + 1 AS idf FROM win),
tf AS (SELECT catalog_id, token AS term, count(*) AS tf FROM tok GROUP BY 1, 2),
r AS (SELECT catalog_id, term, tf * idf AS raw FROM tf JOIN k USING (term))
SELECT catalog_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY catalog_id)) AS weight FROM r
"""

VOCAB_COVERAGE_SQL = "WITH " + _TOKENS + """,
p AS (SELECT unnest(['the', 'love', 'hate', 'queen', 'night', 'wow', 'merpelri', 'snow']) AS probe)
SELECT probe, dict.term IS NOT NULL AS kept, coalesce(dfs.df, 0) AS df
FROM p LEFT JOIN dict ON dict.term = p.probe LEFT JOIN dfs ON dfs.term = p.probe
"""

DROP_PERSON_NAMES_SQL = "WITH " + _TOKENS + """
SELECT catalog_id, pos, token FROM tok WHERE token NOT IN ('niko', 'ada', 'tomas', 'vell')
"""

CONCAT_CLUSTER_CORPUS_SQL = "WITH " + _CLEAN_DOCS + """,
c AS (SELECT catalog_id, text, (('0x' || substr(md5(catalog_id), 1, 8))::UBIGINT % 7)::INT AS cluster FROM clean)
SELECT cluster, string_agg(lower(text), ' ' ORDER BY catalog_id) AS text FROM c GROUP BY cluster
"""


def cluster_topic_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per (K-means cluster, LDA top topic): whether the two groupings agree.

    Both models are fitted on the same TF-IDF vectors; a cluster whose documents
    share one top topic is a grouping both methods find.
    """
    clusters = cluster_documents(spark, data_dir).select("catalog_id", "cluster")
    topics = lda_topics_tfidf(spark, data_dir).select("catalog_id", "top_topic")
    return clusters.join(topics, "catalog_id").groupBy("cluster", "top_topic").agg(
        F.count(F.lit(1)).alias("documents"))

SIMILAR_FILMS_SQL = f"""
WITH w AS ({TFIDF_WEIGHTS_SQL}),
p AS (SELECT a.catalog_id, b.catalog_id AS other_id, round(sum(a.weight * b.weight), 9) AS similarity
      FROM w a JOIN w b ON a.term = b.term AND a.catalog_id <> b.catalog_id GROUP BY ALL)
SELECT catalog_id, row_number() OVER (PARTITION BY catalog_id ORDER BY similarity DESC, other_id) AS rank, other_id, similarity
FROM p QUALIFY rank <= 5
"""
