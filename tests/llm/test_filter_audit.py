"""The filter audit on made-up documents, against applying all orders one by one."""

import random
import re
from itertools import permutations

import numpy as np

from cyclotab.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, digest int, good string"
LABELS = "doc_id long, quality int, toxic int, part string"


def fails(docs):
    out = {}
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[doc_id] = {f for f, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), any((t or "") == text and d < doc_id for d, t, _ in docs)), strict=True) if bad}
    return out


def plain(docs, good, toxic):
    failed, rows = fails(docs), {}
    for part in {lang or "" for *_, lang in docs}:
        ids = {d for d, _, lang in docs if (lang or "") == part}
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {d for d in left if f in failed[d]}
                earlier = {d for d in ids - left if f in failed[d]}
                left -= gone
                shares[f] += len(gone)
                rows[part, "".join(order), step] = [len(left), len(gone), len(earlier), sum(failed[d] == {f} for d in ids),
                                                    len(gone & good), len(gone & toxic)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def test_audit_equals_applying_every_order(spark):
    rng = random.Random(6)

    def text():
        words = [f"{rng.choice(['w', 'w', 'W', 'é'])}{rng.randint(0, rng.choice([40, 4000]))}" for _ in range(rng.choice([150, 199, 200, 260]))]
        return rng.choice([" ", "\n", "\x0b"]).join(words) + rng.choice(["", "", " #", " |"])

    docs = [(i, text(), rng.choice(["en", "fr", None, ""])) for i in range(150)]
    docs += [(i, docs[rng.randint(0, 20)][1], rng.choice(["en", "de"])) for i in range(150, 230)]
    docs += [(230, None, "en"), (231, "", "fr"), (232, "a b " * 40_000, "en")]
    rng.shuffle(docs)
    labels = [(d, rng.randint(0, 1), rng.choice([0, 0, 1]), "own") for d in range(0, 233, 2)] + [(999, 1, 1, ""), (None, 1, 1, "")]
    found = filter_audit.audit_filters(spark.createDataFrame([(*d, "own", 1, "x") for d in docs], DOCS).repartition(3),
                                       spark.createDataFrame(labels * 2, LABELS))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                             "good_lost", "toxic_lost", "shapley"]
    want = plain(docs, {d for d, q, *_ in labels if q}, {d for d, _, t, _ in labels if t})
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in found.collect()} == want


def test_positional_counts_equal_counting_bits():
    rng = np.random.default_rng(7)
    for size in (0, 1, 2, 3, 4, 1000, 4099):
        words = rng.integers(0, 2 ** 32, size, dtype=np.uint32)
        assert filter_audit.positional_counts(words).tolist() == [int((words >> s & 1).sum()) for s in range(32)]


def test_odd_tables(spark):
    nothing = spark.createDataFrame([], LABELS)
    rows = [(1, "a", None, "", 0, "")] * 3 + [(None, "a", None, "", 0, "")]
    repeated = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS), nothing).where("filter_order = 'EABCD'").orderBy("step")
    assert [(r.part, r.kept, r.removed) for r in repeated.collect()] == [("", 1, 3), ("", 0, 1), ("", 0, 0), ("", 0, 0), ("", 0, 0)]
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), nothing).count() == 0
