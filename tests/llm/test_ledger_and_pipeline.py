"""The scan ledger across rule versions, and the corpus pipeline on tables with columns named like its own."""

from dataclasses import replace

import corpus_pipeline
from tidewell.llm import exact_dedup, secret_scan, token_files
from tidewell.session import work_dir


def test_a_raised_rule_version_replaces_old_findings(spark):
    # made-up credentials
    docs = spark.createDataFrame([(1, "key ab12 and abcd1234"), (2, "nothing")], "doc_id long, text string")
    ledger = work_dir(spark, "ledger")
    loose = secret_scan.Rule("code", "[a-z]+[0-9]+", 0, 1)
    strict = replace(loose, least=6, version=2)

    def found(*rules):
        return {r.doc_id: [(f.start, f.end, f.kind) for f in r.findings] for r in secret_scan.scan(docs, ledger, rules).collect()}

    assert found(loose) == {1: [(4, 8, "code"), (13, 21, "code")], 2: []}
    assert found(strict) == {1: [(13, 21, "code")], 2: []}
    assert found(loose) == {1: [(4, 8, "code"), (13, 21, "code")], 2: []}


def test_repeated_rows_are_compared_once(spark):
    docs = spark.createDataFrame([(1, "a b" * 9)] * 300 + [(2, "ab" * 9)], "doc_id long, text string")
    prints = exact_dedup.fingerprints(docs).distinct()
    assert exact_dedup.differing(docs, prints.select("doc_id", "fingerprint", "n_bytes"), chunk_chars=4).isEmpty()
    clash = exact_dedup.exact_groups(docs.union(spark.createDataFrame([(3, "other")], docs.schema)), modulus=1)
    assert {(r.doc_id, r.keep_id, r.group_size) for r in clash.collect()} == {(1, 1, 301), (2, 1, 301), (3, 3, 1)}


def test_token_files_take_the_store_name_that_spark_uses(monkeypatch):
    class Stores:
        from_uri = staticmethod(lambda uri: uri)

    monkeypatch.setattr(token_files.pyarrow.fs, "FileSystem", Stores)
    assert token_files.filesystem("s3a://bucket/ids") == "s3://bucket/ids"


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    prose = [" ".join(f"w{(i * 7 + j * j) % 997}x{i}" for j in range(80)) for i in range(12)]
    rows = [(i % 11 if i else None, t, f"s{i % 2}", i, i, i, i, str(i)) for i, t in enumerate([*prose, prose[3], prose[4] + " more"])]
    rows.append((99, "too short", "s1", 99, 99, 99, 99, "99"))
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, new long, of long, copies long, row_key long, Times string")
    own = {r[1]: r for r in rows[:12]}
    for name, apply in corpus_pipeline.STAGES[:-1]:
        apply(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept = docs.collect()
        assert kept and all(tuple(r)[:8] == own.get(r.text) or r.text in (prose[3], prose[4] + " more") for r in kept)
        assert "too short" not in {r.text for r in kept}
    texts = {r.text for r in kept}
    assert len(texts & {prose[4], prose[4] + " more"}) <= 1
    ids = corpus_pipeline.encode_tokens(spark, docs, "")
    assert ids.columns == ["doc_id", "n_tokens", "ids"] and ids.count() == len(kept)
