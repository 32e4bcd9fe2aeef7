"""Golden cases for text cleaning, tokenising, word index, sequences, subtitles and titles."""

import datetime as dt

from pyspark.sql import functions as F

from tidewell.functions.text import clean_post, word_index_tokens
from tidewell.operators import corpus as C
from tidewell.operators.subtitles import clean_subtitle_files
from tidewell.operators.vocab import encode_sequences, fit_vocabulary, split_ids


def test_clean_post_order_of_steps(spark):
    # Made-up post text for the test.
    df = spark.createDataFrame([("RT @jon_snow: START now! #tag https://example.org/x",), ("ART",), ("  x ",), (None,)], "t string")
    got = [r[0] for r in df.select(clean_post(F.col("t"))).collect()]
    assert got == ["_snow: sta now!", "a", "x", None]


def test_word_index_tokens_keep_apostrophes(spark):
    df = spark.createDataFrame([("Hello,  World! it's\tfine\n",)], "t string")
    assert df.select(word_index_tokens(F.col("t"))).first()[0] == ["hello", "world", "it's", "fine"]


def test_fit_and_encode_golden(spark):
    texts = spark.createDataFrame([(1, "slow river crossing"), (2, "test")], "id long, text string")
    vocab = fit_vocabulary(texts, size=5)
    assert {r.word: r.idx for r in vocab.collect()} == {"slow": 1, "river": 2, "crossing": 3, "test": 4}
    rows = spark.createDataFrame([(1, "slow river crossing"), (2, "lol"), (3, None), (3, "lol")],
                                 "id long, text string")
    enc = encode_sequences(rows, vocab, maxlen=5, clean=False)
    got = sorted(((r.id, r.text, tuple(r.seq)) for r in enc.collect()), key=lambda t: (t[0], str(t[1])))
    assert got[0] == (1, "slow river crossing", (0, 0, 1, 2, 3))
    assert all(seq == (0, 0, 0, 0, 0) for _, _, seq in got[1:])
    assert enc.count() == 4
    two = encode_sequences(spark.createDataFrame([("slow river lol crossing",)], "text string"), vocab, maxlen=2, clean=False)
    assert two.first().seq == [2, 3]


def test_vocabulary_ties_by_first_appearance(spark):
    texts = spark.createDataFrame([(2, "b a"), (1, "c b a c")], "id long, text string")
    got = [(r["word"], r["idx"], r["count"]) for r in fit_vocabulary(texts, 10).orderBy("idx").collect()]
    assert got == [("c", 1, 2), ("b", 2, 2), ("a", 3, 2)]


def test_split_is_deterministic_and_disjoint(spark):
    ids = spark.range(200).select(F.col("id"))
    a = split_ids(ids, "42").collect()
    b = split_ids(ids, "42").collect()
    assert sorted(a) == sorted(b)
    assert {r.split for r in a} <= {"train", "test", "unused"}
    assert len(a) == 200


SUBTITLE = (
    "1\r\n00:00:01,000 --> 00:00:03,000\r\n- <i>HELLO THERE</i>\r\n\r\n"
    "2\r\n00:00:04,000 --> 00:00:06,000\r\n[Nikki]: Wait for me...\r\n... And then\r\n"
)


def test_subtitle_cleaning_golden(spark):
    files = spark.createDataFrame(
        [("tt1.srt", SUBTITLE), ("tt2.srt", "...\n12\nSHORT...\n\n\n\n\nend\n")], "file_name string, content string"
    )
    got = {r.catalog_id: r.text for r in clean_subtitle_files(files).collect()}
    assert got["tt1"] == "hello there Wait for me and then"
    # '...' alone becomes empty; blank lines stay; double spaces are replaced only twice,
    # so five spaces end up as two.
    assert got["tt2"] == " short  end"


def test_corpus_tokens_and_dictionary(spark):
    docs = spark.createDataFrame(
        [("d1", "The snow, the SNOW and a x"), ("d2", "snow falls"), ("d3", "")], "catalog_id string, text string"
    )
    toks = C.document_tokens(docs)
    got = sorted((r.catalog_id, r.pos, r.token) for r in toks.collect())
    assert got == [("d1", 1, "snow"), ("d1", 2, "snow"), ("d2", 1, "snow"), ("d2", 2, "falls")]
    n = docs.agg(F.count(F.lit(1)).alias("n"))
    d = C.prune_dictionary(toks, n, min_df=1, max_df_ratio=0.5, keep_n=10).collect()
    assert [(r.term, r.df) for r in d] == [("falls", 1)]


def test_tfidf_idf_value(spark):
    docs = spark.createDataFrame([("a", "xx yy"), ("b", "xx zz"), ("c", "qq"), ("d", "rr")], "catalog_id string, text string")
    toks = C.document_tokens(docs)
    n = docs.agg(F.count(F.lit(1)).alias("n"))
    w = {(r.catalog_id, r.term): r.weight for r in C.tfidf(toks, n, min_df=2, max_df_ratio=0.5).collect()}
    assert set(w) == {("a", "xx"), ("b", "xx")}
    assert abs(w[("a", "xx")] - 1.0) < 1e-12
    idf = C.idf_table(toks, n, min_df=2).first().idf
    assert abs(idf - 1.5108256237659907) < 1e-9


def test_inflected_words_find_their_lemma_among_the_words(spark):
    words = ["love", "loved", "run", "running", "make", "making", "evening", "even", "snow", "snows", "walked", "carried", "carry"]
    found = {r.word: r.lemma for r in C.lemma_table(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == {"loved": "love", "running": "run", "making": "make", "snows": "snow", "carried": "carry"}
