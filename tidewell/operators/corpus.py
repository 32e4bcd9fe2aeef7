"""Corpus statistics: tokens, document frequencies, dictionary, bag of words, TF-IDF.

Everything is in long form -- (doc, term, value) rows -- so no document's vector
is ever materialised densely, and the shuffles are keyed by (doc, term) or term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.text import ascii_word_tokens

# English stop words (the common 179-word list used by NLTK), removed before topic modelling.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd your yours yourself "
    "yourselves he him his himself she she's her hers herself it it's its itself they them their "
    "theirs themselves what which who whom this that that'll these those am is are was were be been "
    "being have has had having do does did doing a an the and but if or because as until while of at "
    "by for with about against between into through during before after above below to from up down "
    "in out on off over under again further then once here there when where why how all any both each "
    "few more most other some such no nor not only own same so than too very s t can will just don "
    "don't should should've now d ll m o re ve y ain aren aren't couldn couldn't didn didn't doesn "
    "doesn't hadn hadn't hasn hasn't haven haven't isn isn't ma mightn mightn't mustn mustn't needn "
    "needn't shan shan't shouldn shouldn't wasn wasn't weren weren't won won't wouldn wouldn't"
).split()


def document_tokens(docs: DataFrame, key: str = "catalog_id", text_col: str = "text",
                    stop_words=ENGLISH_STOP_WORDS, min_len: int = 2) -> DataFrame:
    """(key, pos, token): ASCII-letter runs of the lower-cased text minus stop words and short tokens.

    pos is 1-based among the kept tokens. The filter runs inside the array (the
    literal IN list becomes a hash-set lookup), so no shuffle or renumbering is needed.
    """
    stops = list(stop_words)
    kept = F.filter(ascii_word_tokens(F.col(text_col)), lambda t: (F.length(t) >= min_len) & ~t.isin(stops))
    exploded = docs.select(key, F.posexplode(kept).alias("pos", "token"))
    return exploded.select(key, (F.col("pos") + 1).cast("int").alias("pos"), "token")


def term_counts(tokens: DataFrame, key: str = "catalog_id") -> DataFrame:
    """(key, term, tf): occurrences of each term in each document (combined map-side)."""
    return tokens.groupBy(key, F.col("token").alias("term")).agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tokens: DataFrame, key: str = "catalog_id", term: str = "token") -> DataFrame:
    """(term, df): documents containing each term (distinct (doc, term) first, combined map-side)."""
    return tokens.select(key, term).distinct().groupBy(term).agg(F.count(F.lit(1)).alias("df"))


def frequency_from_counts(tf: DataFrame) -> DataFrame:
    """(token, df) from (doc, term, tf) rows: every row is one (doc, term) pair."""
    return tf.groupBy(F.col("term").alias("token")).agg(F.count(F.lit(1)).alias("df"))


def df_window(df_table: DataFrame, n_docs: DataFrame, min_df: int = 30, max_df_ratio: float = 0.5) -> DataFrame:
    """Terms with min_df <= df <= max_df_ratio * N, with N as column ``n``.

    ``n_docs`` is a one-row (n) table, used as a scalar subquery (a value, not a join).
    """
    n = n_docs.select("n").scalar()
    return df_table.withColumn("n", n).where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df_ratio) * n))


def prune_dictionary(tokens: DataFrame, n_docs: DataFrame, min_df: int = 30, max_df_ratio: float = 0.5,
                     keep_n: int = 1500, term: str = "token") -> DataFrame:
    """(term, term_id, df): the ``keep_n`` most frequent terms in the df window (ties by term)."""
    window = df_window(document_frequency(tokens, term=term), n_docs, min_df, max_df_ratio)
    order = [F.col("df").desc(), F.col(term).asc()]
    top = window.orderBy(*order).limit(keep_n)
    return top.select(
        F.col(term).alias("term"),
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_id"),
        "df",
    )


def bag_of_words(tokens: DataFrame, dictionary: DataFrame, key: str = "catalog_id") -> DataFrame:
    """(key, term, count) for dictionary terms; the dictionary is capped in size, so broadcast."""
    d = F.broadcast(dictionary.select("term"))
    return term_counts(tokens, key).join(d, "term").select(key, "term", F.col("tf").alias("count"))


def bag_of_words_pruned(tokens: DataFrame, n_docs: DataFrame, min_df: int = 30, max_df_ratio: float = 0.5,
                        keep_n: int = 1500, key: str = "catalog_id") -> DataFrame:
    """Bag of words over the pruned dictionary with the tokens read once: per-(doc, term)
    counts feed both the document frequencies and the result (the shuffle is reused)."""
    tf = term_counts(tokens, key)
    window = df_window(frequency_from_counts(tf), n_docs, min_df, max_df_ratio)
    order = [F.col("df").desc(), F.col("token").asc()]
    kept = window.orderBy(*order).limit(keep_n).select(F.col("token").alias("term"))
    return tf.join(F.broadcast(kept), "term").select(key, "term", F.col("tf").alias("count"))


def tfidf(tokens: DataFrame, n_docs: DataFrame, min_df: int = 30, max_df_ratio: float = 0.5,
          key: str = "catalog_id") -> DataFrame:
    """(key, term, weight): tf * (ln((1 + N) / (1 + df)) + 1), L2-normalised per document.

    Term counts per (doc, term) feed both the document frequencies and the
    weights, so the tokens are read once (the shuffle is reused).
    The kept-term table is not size-capped, so its join is left to the planner
    (AQE broadcasts it when small). The per-document norm is an aggregation
    (combined map-side) joined back on the document, so a very long document
    is never gathered into one ordered window.
    """
    tf = term_counts(tokens, key)
    kept = df_window(frequency_from_counts(tf), n_docs, min_df, max_df_ratio).select(
        F.col("token").alias("term"),
        (F.log((F.lit(1.0) + F.col("n")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )
    raw = tf.join(kept, "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norms = raw.groupBy(key).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("_norm"))
    return raw.join(norms, key).select(key, "term", (F.col("raw") / F.col("_norm")).alias("weight"))


def idf_table(tokens: DataFrame, n_docs: DataFrame, min_df: int = 30, max_df_ratio: float = 0.5) -> DataFrame:
    """(term, df, idf) for the TF-IDF window; the vocabulary of the vector form."""
    return df_window(document_frequency(tokens), n_docs, min_df, max_df_ratio).select(
        F.col("token").alias("term"), "df",
        (F.log((F.lit(1.0) + F.col("n")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )


def vocab_coverage(probes: DataFrame, dictionary: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per probe word: whether it survived pruning, and its document frequency (0 if absent)."""
    dfs = document_frequency(tokens).withColumnRenamed("token", "probe")
    kept = dictionary.select(F.col("term").alias("probe"), F.lit(True).alias("_kept"))
    return (
        probes.join(dfs, "probe", "left").join(kept, "probe", "left")
        .select("probe", F.coalesce("_kept", F.lit(False)).alias("kept"),
                F.coalesce("df", F.lit(0).cast("bigint")).alias("df"))
    )


def drop_tokens(tokens: DataFrame, words) -> DataFrame:
    """Tokens not in ``words`` (positions unchanged, so gaps stay)."""
    return tokens.where(~F.col("token").isin(list(words)))


# Endings and what takes their place, tried in order: loved -> love, walked -> walk, running -> run.
LEMMA_SUFFIX_RULES = (
    ("ies", "y"), ("ied", "y"), ("ing", "e"), ("ing", ""), ("ed", "e"), ("ed", ""),
    *((letter * 2 + ending, letter) for ending in ("ing", "ed") for letter in "bdgklmnprt"), ("es", ""), ("s", ""))
# Words that only look inflected.
LEMMA_EXCEPTIONS = ("being", "ceiling", "christmas", "during", "evening", "morning", "news", "sing", "thing", "wedding")


def lemma_table(words: DataFrame, rules=LEMMA_SUFFIX_RULES, exceptions=LEMMA_EXCEPTIONS,
                min_length: int = 3) -> DataFrame:
    """(word, lemma) derived from the corpus itself: a suffix rule applies only when the
    stripped form is itself a word of the corpus (so 'snows' -> 'snow' only if 'snow' occurs).

    ``words`` is a one-column (word) table of lower-case words; the result covers
    the words some rule reduces. Joins are on the distinct vocabulary, not on rows.
    """
    vocab = words.select("word").distinct()
    cands = vocab.where(~F.col("word").isin(list(exceptions))).select(
        "word",
        F.posexplode(F.array(*[
            F.when(F.col("word").endswith(suf) & (F.length("word") - len(suf) + len(rep) >= min_length),
                   F.concat(F.expr(f"substring(word, 1, length(word) - {len(suf)})"), F.lit(rep)))
            for suf, rep in rules
        ])).alias("rule", "stem"),
    ).where(F.col("stem").isNotNull())
    known = cands.join(vocab.select(F.col("word").alias("stem")), "stem")
    return known.groupBy("word").agg(F.min_by("stem", "rule").alias("lemma"))


def lemmatize(tokens: DataFrame, lemmas: DataFrame, lower: bool) -> DataFrame:
    """Adds ``lemma``: the table's lemma of the lower-cased token, else the token itself;
    lower-cased when ``lower``."""
    joined = tokens.withColumn("word", F.lower("token")).join(lemmas, "word", "left")
    lemma = F.coalesce(F.col("lemma"), F.col("token"))
    return joined.withColumn("lemma", F.lower(lemma) if lower else lemma).drop("word")


def top_terms(tokens: DataFrame, k: int = 20, key: str = "catalog_id") -> DataFrame:
    """(term, count, rank): the k most common tokens, ties by first appearance (document, position).

    Counts combine map-side; only the k kept terms are ranked in one task.
    """
    counts = tokens.groupBy(F.col("token").alias("term")).agg(
        F.count(F.lit(1)).alias("count"), F.min(F.struct(key, "pos")).alias("_first")
    )
    order = [F.col("count").desc(), F.col("_first").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select("term", "count", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def select_corpus(titles: DataFrame, contains: str | None = None, after_year: int | None = None,
                  cluster: int | None = None, not_null: str | None = None) -> DataFrame:
    """Title-table filters: case-sensitive substring, year after, cluster id, non-null column."""
    out = titles
    if contains is not None:
        out = out.where(F.col("title").contains(contains))
    if after_year is not None:
        out = out.where(F.year("date") > after_year)
    if cluster is not None:
        out = out.where(F.col("cluster") == cluster)
    if not_null is not None:
        out = out.where(F.col(not_null).isNotNull())
    return out
