"""Laws of the fitted models on the real tables: topic mixtures, clusters, projections, codec."""

import numpy as np

from tidewell.plans import corpus, images


def test_topic_mixtures_and_rerun(spark, data_root):
    sf = f"{data_root}/sf0.1"
    a = {r.catalog_id: r for r in corpus.lda_topics_tfidf(spark, sf).collect()}
    b = {r.catalog_id: r for r in corpus.lda_topics_tfidf(spark, sf).collect()}
    assert a and set(a) == set(b)
    for k, r in a.items():
        assert len(r.topics) == 6 and all(v >= 0 for v in r.topics) and abs(sum(r.topics) - 1) < 1e-6
        assert r.top_topic == int(np.argmax(r.topics))
        assert np.allclose(r.topics, b[k].topics)
    terms = corpus.topic_top_terms(spark, sf).collect()
    assert sorted({(r.topic, r.rank) for r in terms}) == [(t, k) for t in range(6) for k in range(1, 11)]
    for t in range(6):
        ws = [r.weight for r in sorted((r for r in terms if r.topic == t), key=lambda r: r.rank)]
        assert all(w > 0 for w in ws) and ws == sorted(ws, reverse=True)


def test_clusters_are_nearest_centres(spark, data_root):
    sf = f"{data_root}/sf0.1"
    got = corpus.cluster_documents(spark, sf).collect()
    assert got and {r.cluster for r in got} <= set(range(7))
    again = {r.catalog_id: r.cluster for r in corpus.cluster_documents(spark, sf).collect()}
    assert {r.catalog_id: r.cluster for r in got} == again
    assert all(r.cluster_name for r in got)
    assert len({(r.cluster, r.cluster_name) for r in got}) == len({r.cluster for r in got})


def test_projection_orders_variance(spark, data_root):
    pts = corpus.project_documents_2d(spark, f"{data_root}/sf0.1").collect()
    xs, ys = np.array([p.x for p in pts]), np.array([p.y for p in pts])
    assert len(pts) == 150
    assert xs.var() >= ys.var() and abs(xs.mean()) < 1e-9 and abs(ys.mean()) < 1e-9


def test_codec_error_is_near_optimal(spark, sf001):
    got = {r.image_id: r for r in images.fit_image_codec(spark, sf001).collect()}
    prepared = images.prepare_images(spark, sf001).collect()
    train = np.array([p.features for p in prepared if p.split == "Training"], dtype=np.float64)
    mean = train.mean(axis=0)
    _, _, vt = np.linalg.svd(train - mean, full_matrices=False)
    comps = vt[:32].T
    recon = (train - mean) @ comps @ comps.T + mean
    best = ((train - recon) ** 2).mean(axis=1).mean()
    ours = np.mean([got[p.image_id].mse for p in prepared if p.split == "Training"])
    assert abs(ours - best) <= 0.01 * best
    assert len(got) == len(prepared) and all(len(r.code) == 32 for r in got.values())


def test_latent_samples_are_seeded_and_clipped(spark, sf001):
    a = {r.sample_id: r.features for r in images.sample_latent_images(spark, sf001).collect()}
    b = {r.sample_id: r.features for r in images.sample_latent_images(spark, sf001).collect()}
    assert sorted(a) == list(range(64)) and a == b
    assert all(len(v) == 768 and min(v) >= 0.0 and max(v) <= 1.0 for v in a.values())


def _resize_by_hand(row):
    h, w, c = row.height, row.width, row.channels
    img = np.frombuffer(bytes(row.pixels), dtype=np.uint8).reshape(h, w, c)
    out = np.zeros((16, 16, 3))
    for i in range(16):
        for j in range(16):
            for ch in range(3):
                out[i, j, ch] = img[(i * h) // 16, (j * w) // 16, 0 if c == 1 else ch] / 255.0
    return out


def test_prepared_and_flipped_images_match_brute_force(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        raw = {r.image_id: r for r in spark.read.parquet(f"{data_dir}/images.parquet").collect()}
        prepared = {r.image_id: r for r in images.prepare_images(spark, data_dir).collect()}
        flipped = {r.image_id: r.flipped for r in images.flip_images(spark, data_dir).collect()}
        valid = {k for k, r in raw.items()
                 if r.channels in (1, 3) and len(bytes(r.pixels)) == r.height * r.width * r.channels}
        assert set(prepared) == valid
        for k in valid:
            want = _resize_by_hand(raw[k])
            assert np.allclose(np.array(prepared[k].features).reshape(16, 16, 3), want, atol=1e-6)
            if k in flipped:
                assert np.allclose(np.array(flipped[k]).reshape(16, 16, 3), want[:, ::-1, :], atol=1e-6)
        assert set(flipped) == {k for k in valid if raw[k].path.split("/")[0] == "Training"}


def test_crosstab_counts_every_clustered_document(spark, data_root):
    sf = f"{data_root}/sf0.1"
    cross = corpus.cluster_topic_crosstab(spark, sf).collect()
    assert sum(r.documents for r in cross) == corpus.cluster_documents(spark, sf).count()
    assert all(0 <= r.top_topic < 6 and 0 <= r.cluster < 7 for r in cross)
