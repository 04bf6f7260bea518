"""Importance resampling on made-up texts, against a plain version in one loop."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from cyclotab.llm import importance

COLUMNS = "doc_id long, text string, n_features int, score string, place long, bucket long"


def plain(docs, target, percent, least, longest, buckets):
    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def bucket(f):
        return crc32(f.encode()) % buckets

    source = Counter(bucket(f) for _, t in docs for f in features(t))
    aim = Counter(bucket(f) for t in target for f in features(t))
    s, t = sum(source.values()) + buckets, sum(aim.values()) + buckets
    out = {}
    for doc_id, text in docs:
        gains = [math.floor(1000 * math.log((aim[bucket(f)] + 1) * s / ((source[bucket(f)] + 1) * t))) for f in features(text)]
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        out[doc_id] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32))), None]
    enough = sorted((d for d in out if out[d][0] >= least), key=lambda d: (-out[d][2], d))
    for rank, d in enumerate(enough[:percent * len(enough) // 100], 1):
        out[d][3] = rank
    return {d: tuple(v) for d, v in out.items()}


@pytest.mark.parametrize(("longest", "head"), [(1, 20_000), (1, 3), (2, 20_000), (2, 3)])
def test_draw_equals_plain_version(spark, longest, head, monkeypatch):
    monkeypatch.setattr(importance.learn_head, "__defaults__", (1, importance.BUCKETS, head))
    monkeypatch.setattr(importance, "GROUP_BYTES", 2_000)
    rng = random.Random(5)
    vocabulary = [f"word{int(rng.paretovariate(.7))}" for _ in range(400)] + ["Été", "x_y", "A-B", "ß", "日本", "\x7f"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "?! \n"), (203, "word1 " * 50_000), (204, docs[3][1]), (205, docs[3][1])]
    target = [" ".join(rng.choices(vocabulary[:80], k=50)) for _ in range(10)] + [None, ""]
    found = importance.resample(spark.createDataFrame([(*d, 1, "own", 2, 3) for d in docs], COLUMNS).repartition(5),
                                spark.createDataFrame([(t,) for t in target], "text string"), 30, 20, longest=longest, buckets=50)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: tuple(r[1:]) for r in found.collect()} == plain(docs, target, 30, 20, longest, 50)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a " * 30)] * 4 + [(None, "b " * 30)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "doc_id long, text string")
    rows = importance.resample(docs, nothing, 100).collect()
    assert len(rows) == 5 and sorted(r["rank"] or 0 for r in rows) == [1, 2, 3, 4, 5]
    assert importance.resample(nothing, docs).count() == 0
