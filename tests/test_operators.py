import random

import pytest

from cyclotab.functions.similarity import sorted_score
from cyclotab.operators.ordering import ordered
from cyclotab.operators.similarity import best_match, similarity_join


def _keys(seed, n, alphabet="abcde "):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        s = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 16)))
        out.append(" ".join(sorted(s.split())))
    return out


@pytest.mark.parametrize("threshold", [80, 90, 93, 95])
def test_similarity_join_finds_every_pair(spark, threshold):
    left = list(enumerate(_keys(1, 150)))
    right = [(f"r{i:03d}", k) for i, k in enumerate(_keys(2, 120))]
    ldf = spark.createDataFrame(left, "id int, k string")
    rdf = spark.createDataFrame(right, "label string, k2 string")
    got = {(r[0], r[1]) for r in similarity_join(ldf, "id", "k", rdf, "label", "k2", threshold).collect()}
    want = {(a, b) for a, ka in left for b, kb in right if sorted_score(ka, kb) >= threshold}
    assert got == want and want
    best = {r[0]: (r[1], r[2]) for r in best_match(ldf, "id", "k", rdf, "label", "k2", threshold).collect()}
    for a, ka in left:
        scored = [(sorted_score(ka, kb), b) for b, kb in right if sorted_score(ka, kb) >= threshold]
        if scored:
            top = max(s for s, _ in scored)
            assert best[a] == (min(b for s, b in scored if s == top), top)
        else:
            assert a not in best


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_ordered_numbers_rows_like_a_sort(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.choice("xyz"), rnd.randint(0, 40), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, i int").repartition(parts)
    got = [(r["g"], r["v"], r["i"], r["ord"]) for r in ordered(df, ["g", "v", "i"]).orderBy("ord").collect()]
    want = [(g, v, i, n) for n, (g, v, i) in enumerate(sorted(rows), start=1)]
    assert got == want
