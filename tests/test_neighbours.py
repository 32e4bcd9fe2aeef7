"""The most similar documents against a comparison of all pairs."""

import math
import random

import pytest

from tidewell.operators.neighbours import nearest_documents


@pytest.mark.parametrize("k,strongest", [(3, 2), (5, 50)])
def test_nearest_documents_equal_all_pairs(spark, k, strongest):
    rng = random.Random(k)
    vectors = {}
    for i in range(60):
        terms = {f"t{int(rng.random() ** 2 * 40)}": rng.randint(1, 9) for _ in range(rng.randint(1, 14))}
        vectors[f"d{i:02}"] = terms
    for i in range(60, 72):  # copies, and near copies of one document
        vectors[f"d{i}"] = dict(vectors["d03"], **({"t0": i} if i % 3 == 0 else {}))
    vectors["alone"] = {"nobody": 2}
    for terms in vectors.values():
        length = math.sqrt(sum(w * w for w in terms.values()))
        terms.update({t: w / length for t, w in terms.items()})
    want = []
    for doc, terms in vectors.items():
        scores = [(-round(sum(w * other[t] for t, w in terms.items() if t in other), 9), name)
                  for name, other in vectors.items() if name != doc and terms.keys() & other.keys()]
        want += [(doc, rank + 1, name, -score) for rank, (score, name) in enumerate(sorted(scores)[:k])]
    weights = spark.createDataFrame([(doc, t, w) for doc, terms in vectors.items() for t, w in terms.items()],
                                    "catalog_id string, term string, weight double")
    found = sorted(map(tuple, nearest_documents(weights, k=k, strongest=strongest).collect()))
    assert found == sorted(want)
    table = nearest_documents(weights, k=k, block_rows=7)
    assert sorted(map(tuple, table.collect())) == sorted(want)
    assert nearest_documents(weights.limit(0)).count() == 0
