"""Manufacturer name resolution: properties that its results must have, and hand-worked names."""

import random

import pytest
from pyspark.sql import functions as F

from cyclotab.functions.similarity import lcs_length, token_sort_score
from cyclotab.operators import names as N
from cyclotab.operators import resolve as RS
from cyclotab.plans import resolve_jobs as J
from cyclotab.plans.profile_jobs import registry
from cyclotab.sources.tables import read_table

from hypothesis import given, settings, strategies as st


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abc xy", max_size=25), st.text(alphabet="abc xy", max_size=25))
def test_bit_parallel_lcs_equals_dynamic_program(a, b):
    longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
    assert lcs_length(a, b) == longest[-1][-1]


def test_scores_from_hand_worked_cases():
    assert round(token_sort_score("scandtronix", "scanditronix"), 2) == 95.65
    assert round(token_sort_score("sumitom", "sumitomo"), 2) == 93.33
    assert round(token_sort_score("northfieldinstrument", "northfieldinstrumental"), 2) == 95.24
    assert round(token_sort_score("northfieldinstrument", "northfieldinstrumentally"), 2) == 90.91
    assert token_sort_score("", "") == 100.0


@pytest.mark.parametrize("few", [0, 8, 1000])
def test_long_chains_are_decided_to_the_end(spark, monkeypatch, few):
    monkeypatch.setattr(N, "FEW_LINKS", few)
    nodes = spark.range(25)
    edges = spark.range(24).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["id"]: r["leader"] for r in N.ordered_leaders(nodes, edges).collect()} == {i: i % 2 == 0 for i in range(25)}


@pytest.mark.parametrize("few", [20, 1000])
def test_leaders_equal_a_pass_in_order(spark, monkeypatch, few):
    monkeypatch.setattr(N, "FEW_LINKS", few)
    rng = random.Random(8)
    edges = {(*sorted(rng.sample(range(60), 2)), rng.random() < .3) for _ in range(110)}
    leads = {}
    for b in range(60):
        ahead = [(leads[a], calls) for a, to, calls in edges if to == b]
        leads[b] = (True, False) not in ahead and ((True, True) in ahead or not any(calls for _, calls in ahead))
    found = N.ordered_leaders(spark.range(60), spark.createDataFrame(list(edges), "a long, b long, calls boolean"))
    assert {r["id"]: r["leader"] for r in found.collect()} == leads


def test_chain_of_a_thousand_labels(spark, monkeypatch):
    """Each label resembles the next one only, and every key has two labels."""
    rounds = []
    plain = N.cut_lineage
    monkeypatch.setattr(N, "cut_lineage", lambda df: rounds.append(1) or plain(df))
    key = ["".join(chr(97 + (i + j) % 23) + str((i + j) % 7) for j in range(10)) for i in range(500)]
    canon = spark.createDataFrame([(f"{i:03}{k[3:]}",) for i, k in enumerate(key)] + [(f"{i:03}{k[3:]} Inc",) for i, k in enumerate(key)],
                                  "label string")
    rows = {r["label"]: r["leader"] for r in N.canon_clusters(canon, 80).collect()}
    labels = {x: x.removesuffix(" Inc").lower() for x in sorted(rows)}
    leaders = []
    for label, k in labels.items():
        near = next((x for x in leaders if token_sort_score(labels[x], k) >= 80), label)
        leaders += [label] if near == label else []
        assert rows[label] == near
    assert 1 < len(leaders) < 500 and len(rounds) < 20


def test_clusters_are_not_transitive(spark):
    canon = spark.createDataFrame(
        [("Northfieldinstrument",), ("Northfieldinstrumental",), ("Northfieldinstrumentally",)], "label string")
    got = {r["label"]: r["leader"] for r in N.canon_clusters(canon).collect()}
    assert got == {"Northfieldinstrument": "Northfieldinstrument",
                   "Northfieldinstrumental": "Northfieldinstrument",
                   "Northfieldinstrumentally": "Northfieldinstrumentally"}
    reps = {r["label"]: r["representative"]
            for r in N.canon_representatives(N.canon_clusters(canon)).collect()}
    assert reps["Northfieldinstrument"] == "Northfieldinstrumental"


CASES = [
    ("NIIEFA Rossatom", "Rosatom", "rule"), ("ASCI", "Advanced Cyclotron Systems, Inc. (ACSI)", "rule"),
    ("Advanced Cyclotron Systems Inc.", "Advanced Cyclotron Systems, Inc. (ACSI)", "rule"),
    ("Siemens", "Siemens Healthineers", "rule"), ("CTI", "Siemens Healthineers", "rule"),
    ("CTI/Siemens", "Siemens Healthineers", "rule"), ("PMB-Alcen", "Avelion (Alcen)", "rule"),
    ("ABT", "Best Cyclotron Systems (BCS)", "rule"),
    ("Best Cyclotron Corporation", "Best Cyclotron Systems (BCS)", "rule"),
    ("ABCS Labs", "Best Cyclotron Systems (BCS)", "rule"),
    ("LBT", "Sichuan Longevous Beamtech Co., Ltd (LBT)", "rule"),
    ("The Cyclotron Corporation", "TCC (The Cyclotron Corporation)", "rule"),
    ("Scanditronix-Negative-Ion", "Scanditronix", "rule"), ("Sumotomo", "Sumitomo", "rule"),
    ("Scandtronix", "Scanditronix", "fuzzy"), ("Sumitom", "Sumitomo", "fuzzy"),
    ("Healthineers Siemns", "Siemens Healthineers", "fuzzy"), ("Rosatm", "Rosatm", "identity"),
    ("The Cyclotron Corp", "The Cyclotron Corp", "identity"), ("GE", "GE", "identity"),
    ("GE Healthcare", "GE Healthcare", "identity"), ("IBA", "IBA", "identity"),
]


def _empty_state(spark):
    dec = spark.createDataFrame([], "decision_id long, kind string, raw string, label string, "
                                    "method string, decided_at timestamp")
    ans = spark.createDataFrame([], "answer_id long, kind string, raw string, answer string, answered_at timestamp")
    return dec, ans


def test_hand_worked_names_from_empty_state(spark):
    dec, ans = _empty_state(spark)
    names = spark.createDataFrame([(n, i) for i, (n, _, _) in enumerate(sorted(CASES), 1)], "name string, ord long")
    got = {r["name"]: (r["label"], r["method"]) for r in RS.resolve_names(names, dec, ans).collect()}
    for name, label, method in CASES:
        assert got[name] == (label, method), name


def test_growth_lets_a_later_name_match_an_added_label(spark):
    dec, ans = _empty_state(spark)
    names = spark.createDataFrame([("GE", 1), ("GE Healthcare", 2), ("IBA", 3), ("IBA Group", 4)],
                                  "name string, ord long")
    got = {r["name"]: (r["label"], r["method"]) for r in RS.resolve_names(names, dec, ans, grow=True).collect()}
    assert got["IBA Group"] == ("IBA", "fuzzy")
    assert got["GE Healthcare"] == ("GE Healthcare", "identity")
    canon = {r["label"]: r["added_by"] for r in RS.grown_canon(names, dec, ans).collect()}
    assert canon.get("IBA") == "IBA" and "GE" not in canon


def test_resolver_answers_are_validated(spark):
    dec, _ = _empty_state(spark)
    # Made-up resolver answers for the test.
    ans = spark.createDataFrame([
        (1, "manufacturer", "Rosatm", "Rosatom"), (2, "manufacturer", "GE", "Sumitomo"),
        (3, "manufacturer", "GE2", "NEW: General Electric."), (4, "manufacturer", "SHI", "NEW:Sumitomo Ltd"),
        (5, "manufacturer", "GE3", '"Acme"'),
    ], "answer_id long, kind string, raw string, answer string").withColumn(
        "answered_at", F.current_timestamp())
    canon = RS.Canon(dec)
    names = spark.createDataFrame([(n, i, n) for i, n in enumerate(["GE", "GE2", "GE3", "Rosatm", "SHI"], 1)],
                                  "name string, ord long, rn string")
    got = {r["name"]: (r["result"], r["outcome"]) for r in RS.validate_answers(names, ans, canon).collect()}
    assert got == {"Rosatm": ("Rosatom", "accepted"), "GE": ("GE", "rejected"),
                   "GE2": ("General Electric", "new"), "SHI": ("Sumitomo", "new"), "GE3": ("Acme", "other")}


def test_best_score_of_every_name_in_blocks(spark, small_dir, monkeypatch):
    from cyclotab.operators import similarity

    monkeypatch.setattr(similarity, "BLOCK_ROWS", 40)
    keys = {r["label"]: r["tks"] for r in RS.Canon(read_table(spark, small_dir, "decisions")).labels.collect()}
    names = N.with_keys(N.name_counts(registry(spark, small_dir)), "name", label="_l", cleaned=True)
    tks = {r["name"]: r["tks"] for r in names.collect()}
    got = {r["name"]: (r["match"], r["score"]) for r in J.fuzzy_best_match_job(spark, small_dir).collect()}
    assert set(got) == set(tks)
    for name, key in tks.items():
        best, label = min((-token_sort_score(key, other), label) for label, other in keys.items())
        want = (label if best <= -93 else None, pytest.approx(-best)) if key else (None, None)
        assert got[name] == want


def test_changed_tables_give_new_results(spark, tmp_path):
    dec, _ = _empty_state(spark)
    for label in ("Firstmaker", "Othermaker"):
        row = spark.createDataFrame([(1, "canon", label, label, "stored", None)], dec.schema)
        row.write.mode("overwrite").parquet(str(tmp_path / "decisions.parquet"))
        assert label in {r["label"] for r in J.canon_clusters_job(spark, str(tmp_path)).collect()}


def test_labels_are_renamed_before_they_join_the_canon(spark):
    dec, ans = _empty_state(spark)
    dec = spark.createDataFrame([
        (1, "canon", "Northfieldinstrument", "Northfieldinstrument", "stored", None),
        (2, "canon", "Northfieldinstrumental", "Northfieldinstrumental", "stored", None),
        (3, "manufacturer", "Quirkworks", "Northfieldinstrument", "resolver", None)], dec.schema)
    names = spark.createDataFrame([("Quirkworks", 1)], "name string, ord long")
    assert "Northfieldinstrument" not in {r["label"] for r in RS.grown_canon(names, dec, ans).collect()}


def test_answers_give_way_to_labels_that_earlier_names_added(spark):
    dec, ans = _empty_state(spark)
    # Made-up resolver answer for the test.
    ans = spark.createDataFrame([(1, "manufacturer", "Zetaworks", "NEW:Alphatronic", None)], ans.schema)
    names = spark.createDataFrame([("Alphatronics", 1), ("Zetaworks", 2)], "name string, ord long")
    got = {r["name"]: r["label"] for r in RS.resolve_names(names, dec, ans, grow=True).collect()}
    assert got == {"Alphatronics": "Alphatronics", "Zetaworks": "Alphatronics"}
    assert "Alphatronic" not in {r["label"] for r in RS.grown_canon(names, dec, ans).collect()}


def in_turn(names, answers, stored):
    """Resolve ``names`` one by one, as a plain loop; no name here fits an alias rule."""
    def key(x):
        return " ".join(w for w in x.lower().replace(".", " ").split() if w not in ("inc", "ltd", "systems", "group"))

    canon = dict.fromkeys(N.SEED_CANON)

    def match(text):
        best = min(((-token_sort_score(key(x), key(text)), x) for x in canon), default=(0, None))
        return best[1] if key(text) and best[0] <= -93 else None

    labels = {}
    for name in sorted(names):
        answer = answers.get(name, "")
        text = answer.removeprefix("NEW:")
        if match(name):
            label = match(name)
        elif name in stored:
            label = stored[name]
        elif not answer:
            label = name
        elif answer in canon:
            label = answer if token_sort_score(key(answer), key(name)) >= 90 else name
        else:
            label = match(text) or text
        labels[name] = label
        if len(label) >= 3 and len(key(label)) >= 3:
            canon.setdefault(label, name)
    return labels, canon


def test_answers_that_earlier_names_added(spark):
    dec, ans = _empty_state(spark)
    # Made-up resolver answers for the test.
    given = [("Zetaworks", "Alphatronics"), ("Alphatronicz", "Alphatronics")]
    ans = spark.createDataFrame([(i, "manufacturer", *x, None) for i, x in enumerate(given)], ans.schema)
    names = spark.createDataFrame([("Alphatronics",), ("Alphatronicz",), ("Zetaworks",), ("Zetaworkz Group",)], "name string")
    got = {r["name"]: r["label"] for r in RS.resolve_names(names, dec, ans, grow=True).collect()}
    # Too far from what was answered, Zetaworks keeps its name, joins the canon, and a later name follows it.
    assert got == {"Alphatronics": "Alphatronics", "Alphatronicz": "Alphatronics", "Zetaworks": "Zetaworks",
                   "Zetaworkz Group": "Zetaworkz Group"}
    canon = {r["label"]: r["added_by"] for r in RS.grown_canon(names, dec, ans).collect() if r["added_by"]}
    assert canon == {"Alphatronics": "Alphatronics", "Zetaworks": "Zetaworks", "Zetaworkz Group": "Zetaworkz Group"}


@pytest.mark.parametrize("seed", range(2))
def test_growth_equals_resolving_names_one_by_one(spark, seed, monkeypatch):
    monkeypatch.setattr(N, "FEW_LINKS", 5 if seed == 1 else 1000)
    rng = random.Random(seed)
    roots = ["".join(rng.choice("bdfgklmnprtvz") + rng.choice("eiou") for _ in range(9)) for _ in range(7)]

    def word():
        root = rng.choice(roots)
        at = rng.randrange(len(root))
        return (root[:at] + rng.choice("qxw") + root[at + rng.randint(0, 1):]).capitalize() + rng.choice(["", "", " Group", " Inc"])

    names = sorted({word() for _ in range(60)} | {r.capitalize() for r in roots[:4]} | {"Ge", "Xy"})
    answers = {n: rng.choice([rng.choice(names), word(), "NEW:" + word(), "NEW:" + rng.choice(names)])
               for n in names if rng.random() < .6}
    stored = {n: rng.choice([word(), rng.choice(names)]) for n in names if rng.random() < .15}
    dec, ans = _empty_state(spark)
    dec = spark.createDataFrame([(i, "manufacturer", *x, "resolver", None) for i, x in enumerate(stored.items())], dec.schema)
    ans = spark.createDataFrame([(i, "manufacturer", *x, None) for i, x in enumerate(answers.items())], ans.schema)
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    growth = RS.Growth(frame, dec, ans)
    labels, canon = in_turn(names, answers, stored)
    assert {r["label"]: r["added_by"] for r in growth.labels().collect()} == canon
    assert {r["name"]: r["label"] for r in RS.resolve_names(frame, dec, ans, grow=True, growth=growth).collect()} == labels


def test_resolver_payloads_hold_the_canon_once(spark, small_dir, monkeypatch):
    import json

    from cyclotab.operators.resolve import Canon
    from cyclotab.plans import report_jobs

    monkeypatch.setattr(report_jobs, "CANON_BLOCK", 5)
    found = {}
    for r in report_jobs.resolver_payloads_job(spark, small_dir).collect():
        found.setdefault(r.kind, []).append(json.loads(r.payload))
    labels = [r.label for r in Canon(spark.read.parquet(f"{small_dir}/decisions.parquet")).labels.collect()]
    assert sorted(x for block in found["canon"] for x in block["labels"]) == sorted(labels)
    assert len(found["canon"]) > 1 and len({block["canon"] for block in found["canon"]}) == 1
    assert found["manufacturer"] and all(set(x) == {"raw", "canon"} and x["canon"] == found["canon"][0]["canon"]
                                         for x in found["manufacturer"])
