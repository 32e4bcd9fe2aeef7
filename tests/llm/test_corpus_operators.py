"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tidewell.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    mixing,
    quality_model,
    quality_rules,
    repeated_spans,
    secret_scan,
    shared_passages,
    token_files,
)
from tidewell.llm.jobs import RANK_FILE, TOKENIZER_FILE, rotating_weights, scan_documents, tokenizer_file
from tidewell.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, holder string, family long, fingerprint long, copies int"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: prose, exact and near copies, shared passages, odd spacing, null, empty and long ones."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(3, 160)) for _ in range(60)]
    passage = prose(rng, 70)
    near = texts[0].split() + prose(rng, 80).split()
    for i in range(12):
        changed = list(near)
        changed[rng.randrange(len(near))] = f"edit{i}"
        texts.append(" ".join(changed))
    texts += [texts[3]] * 9 + [texts[4].replace(" ", "  \n"), texts[5].upper()]
    texts += [prose(rng, 40) + " " + passage + " " + prose(rng, 30) for _ in range(6)]
    texts += ["a" * 900, "ab" * 250, "é" * 150 + " 🙂", "  x  y ", "\n\n", "", None, "one two", prose(rng, 9000), "it's\tfine  now"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns whose names the operators also use inside, and nulls in them."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, None, i, None, 3) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_tiktoken_and_decodes_to_the_text(docs, rows, empty):
    ranks = tokenizer_file(RANK_FILE)
    table = bpe.merge_table(ranks)
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table.ranks, special_tokens={})
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()}
    for doc_id, text in rows:
        ids = np.frombuffer(found[doc_id].ids, "<u4").tolist()
        assert ids == plain.encode_ordinary(text or "")
        assert bytes(found[doc_id].decoded) == (text or "").encode()
        assert found[doc_id].n_tokens == len(ids)
    assert bpe.encode(empty, ranks).count() == 0


def test_merges_keep_their_order_within_a_word():
    table = bpe.merge_table(tokenizer_file(RANK_FILE))
    plain = tiktoken.Encoding("plain", pat_str=r"[\s\S]+", mergeable_ranks=table.ranks, special_tokens={})
    rng = random.Random(1)
    words = ["".join(rng.choices("abtheinro", k=rng.randint(2, 200))) for _ in range(500)]
    flat, counts = bpe.replay_merges([w.encode() for w in words], table)
    for word, ids in zip(words, np.split(flat, np.cumsum(counts)[:-1]), strict=True):
        if word.encode() not in table.ranks:
            assert ids.tolist() == plain.encode_ordinary(word)


def test_quality_scores_tell_held_out_labels_apart(spark, docs, empty):
    rng = random.Random(2)
    good = [(i, prose(rng, 80), 1) for i in range(0, 400, 2)]
    bad = [(i, " ".join(w + "###" for w in prose(rng, 80).split()), 0) for i in range(1, 400, 2)]
    made = spark.createDataFrame([*good, *bad], "doc_id long, text string, label int")
    scored = quality_model.classify(made.drop("label"), made.select("doc_id", "label")).where("held_out").collect()
    assert len(scored) > 40
    assert all((r.score >= 0.3) == (r.doc_id % 2 == 0) for r in scored)
    assert quality_model.classify(empty, made).count() == 0
    every = quality_model.classify(docs, made).collect()
    assert len(every) == docs.count() and all(0 <= r.score <= 1 for r in every)


@pytest.mark.parametrize("block", [512, 4])
def test_similarity_groups_equal_brute_force(docs, rows, empty, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 2)
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    found = jaccard_join.similar_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), group[d]) for d in sets}
    assert jaccard_join.similar_groups(empty).count() == 0


def test_similar_documents_of_one_prefix_are_linked_without_outside_links(spark):
    words = [f"word{i}" for i in range(40)]
    # the shingles that differ are frequent, so they come after the prefix
    frequent = [" ".join([*words[-4:], last]) for last in ("here", "there")]
    made = [" ".join([*words, last]) for last in ("here", "there")] + frequent * 5
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").coalesce(1)
    found = jaccard_join.prefixes(docs, 5, 75).where("doc_id < 2").collect()
    assert len({r.key for r in found}) == 1 and len({r.whole for r in found}) == 2
    groups = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()}
    assert groups == {0: 0, 1: 0} | {i: 2 + i % 2 for i in range(2, 12)}


def test_rule_measures_equal_brute_force_and_clean_documents_stay(docs, rows, empty):
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 50 or len(repeated) > 0.5 * len(words))
        assert r.kept or r.base_failed or r.soft_failures
    assert quality_rules.judge(empty).count() == 0


@pytest.mark.parametrize("modulus", [exact_dedup.PRIME, 5])
def test_exact_groups_survive_colliding_fingerprints(docs, rows, empty, modulus):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    found = {r.doc_id: r for r in exact_dedup.exact_groups(docs, modulus).collect()}
    for text, members in groups.items():
        for _, doc_id in members:
            r = found[doc_id]
            assert (r.keep_id, r.group_size, r.kept) == (min(members)[1], len(members), doc_id == min(members)[1])
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.exact_groups(empty).count() == 0


def test_fingerprints_compose():
    data = random.Random(3).randbytes(200_000)
    left, right = data[:70_000], data[70_000:]
    joined = exact_dedup.combine(exact_dedup.fingerprint(left), exact_dedup.fingerprint(right), len(right))
    assert joined == exact_dedup.fingerprint(data)


def test_token_files_round_trip(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    definition = tokenizer_file(TOKENIZER_FILE).decode()
    tokenizer = Tokenizer.from_str(definition)
    manifest = token_files.write_shards(docs, definition, work_dir(spark, "ids"), block_ids=64)
    found = {r.doc_id: r for r in token_files.read_shards(spark, manifest).collect()}
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[doc_id].start, np.frombuffer(found[doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    nothing = token_files.write_shards(empty, definition, work_dir(spark, "ids"))
    assert token_files.read_shards(spark, nothing).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert (token_files.unpack(packed, len(ids), bits) == ids).all()


def test_shared_passages_are_found_and_others_left_alone(docs, rows, empty):
    found = shared_passages.shared_passages(docs).collect()
    places = defaultdict(list)
    for doc_id, text in rows:
        words = [w.lower() for w in WORD.findall(text or "")]
        for i in range(len(words) - 49):
            places[tuple(words[i:i + 50])].append(doc_id)
    exact = {d for docs_with in places.values() if len(set(docs_with)) > 1 for d in docs_with}
    assert exact <= {r.doc_id for r in found}
    assert {r.doc_id for r in found} <= exact | set(range(60, 72)) | {0}
    assert shared_passages.shared_passages(empty).count() == 0


def test_edited_passages_are_found_as_by_brute_force(spark):
    rng = random.Random(8)
    made = []
    for _ in range(150):  # made-up passages with up to two words changed, each between other words
        passage = prose(rng, 50).split()
        edited = list(passage)
        for at in rng.sample(range(50), 2):
            edited[at] = "edited"
        made += [" ".join([prose(rng, 40), *p, prose(rng, 40)]) for p in (passage, edited)]
    sets = [[tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)] for t in made]
    wanted = set()
    for d, own in enumerate(sets):
        hit = [x in set(sets[d ^ 1]) for x in own]
        if any(100 * sum(hit[i:i + 46]) >= 75 * 46 for i in range(len(hit) - 45)):
            wanted.add(d)
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    assert len(wanted) > 100
    assert {r.doc_id for r in shared_passages.shared_passages(docs).collect()} == wanted


def test_passages_are_found_behind_documents_that_quote_a_part(spark):
    rng = random.Random(9)
    passage = prose(rng, 50).split()
    # made-up texts: many quote 30 words of the passage, two have all of it
    made = [" ".join([prose(rng, 60), *passage[at:at + 30], prose(rng, 60)]) for at in [0, 10, 20] * 10]
    made[14:14] = [" ".join([prose(rng, 60), *passage, prose(rng, 60)]) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = shared_passages.shared_passages(docs).collect()
    assert {(r.doc_id, r.partner_id) for r in found} == {(14, 15), (15, 14)}


def test_every_shared_window_and_link_is_found(spark):
    rng = random.Random(10)
    parts = [prose(rng, 58).split() for _ in range(6)]
    made = []
    for i in range(70):  # made-up texts: passages with changed words, or their pieces in another order
        one, two = (list(parts[rng.randrange(i % 5 + 1)]) for _ in range(2))
        one[rng.randrange(58)] = "edited"
        if i % 4 == 0:  # overlapping quotes of the passage in several places
            one = [w for at in range(0, 50, 8) for w in [*one[at:at + 12], *prose(rng, 3).split()]]
        made.append(" ".join([prose(rng, 20), *one, prose(rng, i % 9), *two[i % 30:], prose(rng, 20)]))
    made += [prose(rng, 90) for _ in range(5)]
    lists = [[tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)] for t in made]
    sets = [set(x) for x in lists]
    windows, group = [set() for _ in made], list(range(len(made)))
    for a, own in enumerate(lists):
        for b, other in enumerate(sets):
            hit = [x in other for x in own]
            found = [i for i in range(len(hit) - 45) if 100 * sum(hit[i:i + 46]) >= 75 * 46] if a != b else []
            windows[a].update(w for i in found for w in range(i, i + 50))
            if found:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    rows = shared_passages.passage_groups(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(group))
    for r in rows:
        assert {w for p in r.passages for w in range(p.start_word, p.end_word)} == windows[r.doc_id]


def test_a_shared_passage_does_not_compare_all_its_documents(spark, monkeypatch):
    rng = random.Random(12)
    passage, made = prose(rng, 120), []
    for _ in range(60):  # made-up texts: the passage between two phrases that one other text has, too
        one, two = prose(rng, 12), prose(rng, 12)
        made += [" ".join([prose(rng, 40), one, passage, two, prose(rng, 40)]), " ".join([one, prose(rng, 60), two])]
    compared, plain = [], shared_passages.matches

    def counted(outlined, pairs, *rest):
        compared.append(pairs.count())
        return plain(outlined, pairs, *rest)

    monkeypatch.setattr(shared_passages, "matches", counted)
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    rows = shared_passages.passage_groups(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i if i % 2 else 0 for i in range(len(made))}
    assert sum(compared) < 5 * len(made)


def test_secret_spans_equal_python_matches_and_rescans_read_nothing(spark, docs, empty):
    # made-up credentials
    texts = ["password = abc123xyz, token:ab", 'api_key": "k-12345678" secret: token: abcdef', "AKIA" + "Z9" * 8 + " AKIA12",
             "é🙂 " + "0af" * 9 + " deadbeef", "TOKEN=a.b-c_d/e+f= passwd:'hunter22'", "", None]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id long, text string")
    patterns = [(0, re.compile(secret_scan.BASE_RULES[0].pattern.replace(r"\x20", " ")), 2, 6),
                (1, re.compile(r"AKIA[A-Z0-9]+"), 0, 20), (2, re.compile(r"[0-9a-f]+"), 0, 24)]
    ledger = work_dir(spark, "ledger")
    first = secret_scan.scan(made, ledger).collect()
    for r in first:
        text = texts[r.doc_id % len(texts)] or ""
        wanted = sorted((m.start(), place, m.end()) for place, p, g, least in patterns for m in p.finditer(text)
                        if len(m[g]) >= least)
        assert [(x.start, x.place, x.end) for x in r.findings if x.place < 3] == wanted
    read = spark.read.parquet(ledger).count()
    assert read == len(set(t or "" for t in texts))
    assert sorted(secret_scan.scan(made, ledger).collect()) == sorted(first)
    assert spark.read.parquet(ledger).count() == read
    assert secret_scan.scan(empty, work_dir(spark, "ledger")).count() == 0


def test_mix_meets_its_targets_and_repeats(docs, spark, empty):
    rng = random.Random(4)
    made = spark.createDataFrame([(i, prose(rng, rng.randint(5, 60)), None if i % 5 == 0 else f"s{i % 5 % 4}") for i in range(2000)],
                                 "doc_id long, text string, source string")
    mixed = mixing.mix(made, rotating_weights)
    by_source = made.select("doc_id", "source").join(mixed, "doc_id").groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("total"))
    sources = by_source.collect()
    assert sum(s.target for s in sources) == pytest.approx(1.5 * sum(s.total for s in sources))
    assert all(abs(s.taken - s.target) <= 60 and s.target <= 2 * s.total + 1e-6 for s in sources)
    assert sorted(mixing.mix(made, rotating_weights).collect()) == sorted(mixed.collect())
    assert mixing.mix(docs, rotating_weights).count() == docs.count()
    assert mixing.mix(empty, rotating_weights).count() == 0


@pytest.mark.parametrize("length", [200, 30])
def test_repeated_strings_are_removed_as_by_brute_force(docs, rows, empty, length):
    data = {doc_id: (text or "").encode() for doc_id, text in rows}
    times = Counter(d[i:i + length] for d in data.values() for i in range(len(d) - length + 1))
    found = {r.doc_id: r for r in repeated_spans.remove_repeats(docs, length).collect()}
    for doc_id, text in data.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        assert bytes(found[doc_id].kept) == bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert sum(s.end - s.start for s in found[doc_id].spans) == sum(gone)
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_scan_job_counts_and_lists_spans(spark, tmp_path):
    made = spark.createDataFrame([(1, "x token=abcdef1 passwd: qwerty"), (2, None)], "doc_id long, text string")  # made up
    made.write.parquet(str(tmp_path / "documents.parquet"))
    first, second = scan_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    spans = "assign:2:15,assign:16:30"
    assert (first.n_assign, first.n_access, first.n_hex, first.spans) == (2, 0, 0, spans)
    assert first.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (second.n_assign, second.spans, second.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())


def test_pipeline_keeps_different_texts_of_one_id_and_texts_without_id(spark):
    rng = random.Random(11)
    made = [prose(rng, 80) for _ in range(5)]
    ids = [1, 1, None, None, 2]
    docs = spark.createDataFrame([(i, t, "a") for i, t in [*zip(ids, made, strict=True), (1, made[0])]],
                                 "doc_id long, text string, source string")
    for apply in (corpus_pipeline.apply_quality_rules, corpus_pipeline.drop_exact_copies):
        docs = apply(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(zip(ids, made, strict=True))
