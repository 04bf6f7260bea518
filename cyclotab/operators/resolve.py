"""Resolving distinct manufacturer names to canon labels.

Per distinct name, the first that applies: an alias rule, a fuzzy canon
match, a stored decision, a validated resolver answer, or the name itself.
All steps are joins of the distinct names against small keyed tables; only
names a cheaper step leaves open reach the later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclotab.functions.similarity import sorted_score_udf, sorted_tokens
from cyclotab.functions.text import clean_label, strong_key, trim_ws
from cyclotab.operators import names as N
from cyclotab.operators.similarity import best_match, similarity_join
from cyclotab.session import cut_lineage

# A canon label that a resolver may never pick for a name (rule 2 already
# took every name it would be right for).
DENIED_ANSWERS = ("Advanced Cyclotron Systems",)


def latest(df: DataFrame, keys, order_cols, value_cols) -> DataFrame:
    """Per key, the values of the row with the greatest ``order_cols``.

    ``max_by`` aggregates partially on the map side, so a hot key never
    gathers its rows on one task.
    """
    vals = F.struct(*[F.col(c) for c in value_cols])
    order = F.struct(*[F.col(c) for c in order_cols])
    agg = df.groupBy(*keys).agg(F.max_by(vals, order).alias("_v"))
    return agg.select(*keys, *[F.col("_v")[c].alias(c) for c in value_cols])


def stored_decisions(decisions: DataFrame, kind: str) -> DataFrame:
    """Usable stored decisions per raw name: the latest row of the kind, kept
    when its label is non-empty and its method is not 'identity'."""
    last = latest(decisions.where(F.col("kind") == kind), ["raw"], ["decided_at", "decision_id"],
                  ["label", "method"])
    return (last.where(F.col("label").isNotNull() & (F.col("label") != "") & (F.col("method") != "identity"))
            .select("raw", F.col("label").alias("stored_label")))


def latest_answers(answers: DataFrame, kind: str) -> DataFrame:
    """The latest stored resolver answer per raw name of the kind."""
    return latest(answers.where(F.col("kind") == kind), ["raw"], ["answered_at", "answer_id"], ["answer"])


def strip_answer(col) -> F.Column:
    """Strip white space, then double quotes, then single quotes at the ends."""
    s = trim_ws(col)
    s = F.regexp_replace(s, '^"+|"+$', "")
    return F.regexp_replace(s, "^'+|'+$", "")


class Canon:
    """The renamed canon: representative labels with keys, and the renaming
    of every starting label to its representative.

    Both are small checkpointed tables, built once per job and passed along.
    """

    def __init__(self, decisions: DataFrame, threshold: float = N.CLUSTER_THRESHOLD):
        self.clusters = cut_lineage(N.canon_clusters(N.canon_union(decisions), threshold))
        self.rep_map = cut_lineage(N.canon_representatives(self.clusters))
        labels = self.rep_map.select(F.col("representative").alias("label")).distinct()
        self.labels = cut_lineage(N.with_keys(labels, "label", cleaned=True).select("label", "tks"))

    def rename(self, df: DataFrame, col: str) -> DataFrame:
        """Replace ``col`` by its representative when it is a canon member."""
        m = self.rep_map.select(F.col("label").alias("_m"), F.col("representative").alias("_r"))
        return (df.join(m, df[col] == m["_m"], "left")
                .withColumn(col, F.coalesce("_r", col)).drop("_m", "_r"))


def fuzzy_matches(texts: DataFrame, col: str, canon_labels: DataFrame,
                  threshold: float = N.MATCH_THRESHOLD) -> DataFrame:
    """Best canon label (score >= threshold) per distinct text: (col, match,
    match_score). Texts whose strong key is empty never match."""
    keyed = (texts.select(col).where(F.col(col).isNotNull()).distinct()
             .withColumn("tks", sorted_tokens(strong_key(F.col(col))))
             .where(F.col("tks") != ""))
    best = best_match(keyed, col, "tks", canon_labels.select(F.col("label").alias("_lab"), "tks"),
                      "_lab", "tks", threshold)
    return best.select(col, F.col("_lab").alias("match"), F.col("score").alias("match_score"))


def validate_answers(names: DataFrame, answers: DataFrame, canon: Canon,
                     threshold: float = N.MATCH_THRESHOLD) -> DataFrame:
    """Accept, snap or reject the latest stored answer of each name.

    ``names`` has ``name`` (the distinct name) and ``rn`` (the name after
    canon renaming, under which answers are looked up). Returns name,
    answer, result, outcome for names with a usable answer.
    """
    ans = latest_answers(answers, "manufacturer")
    a = names.join(ans.withColumnRenamed("raw", "rn"), "rn")
    a = a.withColumn("s", strip_answer("answer"))
    is_new = F.col("s").startswith("NEW:")
    a = a.withColumn("x", F.when(is_new, clean_label(trim_ws(F.substring(F.col("s"), 5, 1 << 30))))
                     .otherwise(clean_label("s")))
    a = a.where(F.col("x") != "")
    a = canon.rename(a.withColumn("chosen", F.col("x")), "chosen")
    canon_set = canon.labels.select(F.col("label").alias("chosen"), F.lit(True).alias("in_canon"))
    a = a.join(canon_set, "chosen", "left")
    need_fuzzy = is_new | F.col("in_canon").isNull()
    fm = fuzzy_matches(a.where(need_fuzzy).select(F.when(is_new, F.col("x")).otherwise(F.col("chosen")).alias("q")),
                       "q", canon.labels, threshold)
    a = a.withColumn("q", F.when(need_fuzzy, F.when(is_new, F.col("x")).otherwise(F.col("chosen"))))
    a = a.join(fm, "q", "left")
    pair = sorted_score_udf(sorted_tokens(strong_key(F.col("rn"))), sorted_tokens(strong_key(F.col("chosen"))))
    a = a.withColumn("pair_score", F.when(~need_fuzzy, pair))
    outcome = (F.when(is_new, F.lit("new"))
               .when(F.col("in_canon") & F.col("chosen").isin(*DENIED_ANSWERS), F.lit("rejected"))
               .when(F.col("in_canon") & (F.col("pair_score") >= N.ACCEPT_THRESHOLD), F.lit("accepted"))
               .when(F.col("in_canon"), F.lit("rejected"))
               .otherwise(F.lit("other")))
    result = (F.when(outcome == "new", F.coalesce("match", "x"))
              .when(outcome == "accepted", F.col("chosen"))
              .when(outcome == "rejected", F.col("rn"))
              .otherwise(F.coalesce("match", "chosen")))
    # What the answer proposes, for a canon that has grown since: only labels of the starting canon are settled.
    open_answer = F.when(need_fuzzy, F.struct(
        F.col("chosen").alias("label"), is_new.alias("new"), "match", "match_score",
        F.when(F.col("chosen").isin(*DENIED_ANSWERS), 0.0).otherwise(pair).alias("pair_score")))
    out = a.select("name", "rn", "answer", result.alias("result"), outcome.alias("outcome"), open_answer.alias("proposal"))
    return canon.rename(out, "result")


def _base_resolution(names: DataFrame, canon: Canon, decisions: DataFrame, answers: DataFrame | None,
                     threshold: float) -> DataFrame:
    """Per name (name, rn): rule label, fuzzy match against the starting
    canon with its score, and the fallback (stored, resolver or identity).
    Without ``answers`` no resolver is consulted."""
    keyed = N.with_keys(names, "rn", label="_lab", cleaned=True)
    rule, rule_label = N.alias_rule_columns()
    keyed = keyed.withColumn("rule_label", rule_label).withColumn("rule", rule)
    keyed = canon.rename(keyed, "rule_label")
    fm = fuzzy_matches(keyed.where(F.col("rule_label").isNull()).select("rn"), "rn", canon.labels, threshold)
    stored = stored_decisions(decisions, "manufacturer").withColumnRenamed("raw", "rn")
    base = keyed.join(fm, "rn", "left").join(stored, "rn", "left")
    if answers is None:
        base = base.withColumn("resolver_label", F.lit(None).cast("string")).withColumn("proposal", F.lit(None))
    else:
        validated = validate_answers(names, answers, canon, threshold)
        base = base.join(validated.select("name", F.col("result").alias("resolver_label"), "proposal"), "name", "left")
    fallback = F.coalesce("stored_label", "resolver_label", "rn")
    fb_method = (F.when(F.col("stored_label").isNotNull(), F.lit("stored"))
                 .when(F.col("resolver_label").isNotNull(), F.lit("resolver"))
                 .otherwise(F.lit("identity")))
    out = base.select("name", "rn", "tks", "rule_label",
                      F.col("match").alias("fuzzy_label"), F.col("match_score").alias("fuzzy_score"),
                      fallback.alias("fallback_label"), fb_method.alias("fallback_method"),
                      F.when(F.col("stored_label").isNull(), F.col("proposal")).alias("proposal"))
    return canon.rename(out, "fallback_label")


def unsettled_names(names: DataFrame, decisions: DataFrame, canon: Canon) -> DataFrame:
    """name and rn (the name after canon renaming) of the names in ``names`` that no
    alias rule, fuzzy match or usable stored decision settles."""
    renamed = canon.rename(names.select("name").withColumn("rn", F.col("name")), "rn")
    base = _base_resolution(renamed, canon, decisions, None, N.MATCH_THRESHOLD)
    return base.where("rule_label IS NULL AND fuzzy_label IS NULL AND fallback_method <> 'stored'").select("name", "rn")


def resolve_names(names: DataFrame, decisions: DataFrame, answers: DataFrame,
                  grow: bool = False, threshold: float = N.MATCH_THRESHOLD,
                  canon: Canon | None = None, growth: Growth | None = None) -> DataFrame:
    """Label and method per distinct name, as a checkpointed table; see
    :func:`_resolve_names`. A job that also wants the grown canon passes ``growth``."""
    return cut_lineage(_resolve_names(names, decisions, answers, grow, threshold, canon, growth))


def _resolve_names(names: DataFrame, decisions: DataFrame, answers: DataFrame,
                   grow: bool = False, threshold: float = N.MATCH_THRESHOLD,
                   canon: Canon | None = None, growth: Growth | None = None) -> DataFrame:
    """Label and method per distinct name.

    ``names`` has ``name`` (distinct cleaned names, visited in ascending
    code-point order). With ``grow``, labels accepted for earlier names join
    the canon and become fuzzy targets for later ones; see
    :func:`grown_canon`. Returns name, label, method.
    """
    if grow:
        growth = growth or Growth(names, decisions, answers, threshold, canon)
        canon, base, leaders = growth.canon, growth.base, growth.leaders
    else:
        canon = canon or Canon(decisions)
        rn = canon.rename(names.select("name").withColumn("rn", F.col("name")), "rn")
        base = cut_lineage(_base_resolution(rn, canon, decisions, answers, threshold))
        label = F.coalesce("rule_label", "fuzzy_label", "fallback_label")
        method = (F.when(F.col("rule_label").isNotNull(), F.lit("rule"))
                  .when(F.col("fuzzy_label").isNotNull(), F.lit("fuzzy"))
                  .otherwise(F.col("fallback_method")))
        out = base.select("name", label.alias("label"), method.alias("method"))
        return canon.rename(out, "label")

    base = _answered(base, leaders, threshold)
    open_names = base.where(F.col("rule_label").isNull())
    added = similarity_join(open_names.select(F.col("name").alias("_n"), "tks"), "_n", "tks",
                            leaders.select(F.col("name").alias("_k"), F.col("label_tks").alias("tks")),
                            "_k", "tks", threshold)
    added = (added.join(leaders.select(F.col("name").alias("_k"), F.col("label").alias("_kl")), "_k")
             .where(F.col("_k") < F.col("_n"))
             .groupBy("_n").agg(F.min_by(F.struct(F.col("_kl").alias("l"), F.col("score").alias("s")),
                                         F.struct(-F.col("score"), F.col("_kl"))).alias("g")))
    res = base.join(added.withColumnRenamed("_n", "name"), "name", "left")
    start = F.struct(-F.col("fuzzy_score"), F.col("fuzzy_label"))
    grown = F.struct(-F.col("g.s"), F.col("g.l"))
    best_fuzzy = (F.when(F.col("fuzzy_label").isNull(), F.col("g.l"))
                  .when(F.col("g").isNull(), F.col("fuzzy_label"))
                  .when(grown < start, F.col("g.l"))
                  .otherwise(F.col("fuzzy_label")))
    label = F.coalesce("rule_label", best_fuzzy, "fallback_label")
    method = (F.when(F.col("rule_label").isNotNull(), F.lit("rule"))
              .when(best_fuzzy.isNotNull(), F.lit("fuzzy"))
              .otherwise(F.col("fallback_method")))
    out = res.select("name", label.alias("label"), method.alias("method"))
    return canon.rename(out, "label")


def _qualifies(label) -> F.Column:
    """A label may join the canon if it and its strong key have 3+ characters."""
    return (F.length(clean_label(label)) >= 3) & (F.length(strong_key(label)) >= 3)


def _growth_leaders(base: DataFrame, canon: Canon, threshold: float) -> DataFrame:
    """The labels that join the canon while names are resolved in order: id, name
    (whose resolution adds it), label and label_tks.

    A name that neither a rule nor the starting canon settles adds its fallback
    label if that qualifies and is new, unless an earlier added label resembles
    the name, or what a resolver answered for it. If an earlier name has added
    exactly the label that was answered, and that is too far from the name, the
    answer is rejected and the name itself joins. So each name has up to two
    labels to add, and a greedy pass over all of them in name order decides.
    """
    proposal = F.col("proposal")
    unsettled = cut_lineage(base.where(F.col("rule_label").isNull() & F.col("fuzzy_label").isNull()))
    # A name holds no line break, so its second label's id sorts between it and all later names.
    first = unsettled.select(F.col("name").alias("id"), "name", F.col("fallback_label").alias("label"))
    second = unsettled.where(~proposal["new"] & (proposal["pair_score"] < N.ACCEPT_THRESHOLD)).select(
        F.concat("name", F.lit("\n")).alias("id"), "name", F.col("rn").alias("label"), proposal["label"].alias("answer"))
    labels = (first.withColumn("answer", F.lit(None).cast("string")).unionByName(second).where(_qualifies(F.col("label")))
              .join(canon.labels.select("label"), "label", "left_anti"))
    labels = cut_lineage(labels.withColumn("label_tks", sorted_tokens(strong_key(F.col("label")))))
    added = labels.select(F.col("id").alias("a"), F.col("label").alias("added"), F.col("label_tks").alias("tks"))

    def near(texts: DataFrame, text: F.Column) -> DataFrame:
        keyed = texts.select("name", sorted_tokens(strong_key(text)).alias("tks"))
        return similarity_join(keyed, "name", "tks", added, "a", "tks", threshold).select("name", "a")

    ids = labels.select("name", F.col("id").alias("b"))
    by_name = near(unsettled, F.col("rn")).join(ids, "name")
    by_answer = near(unsettled.where(proposal.isNotNull()), proposal["label"]).withColumn("b", F.col("name"))
    same = first.join(added.select("a", F.col("added").alias("label")), "label").select("name", "a", F.col("id").alias("b"))
    rules_out = by_name.unionByName(by_answer).unionByName(same).withColumn("calls", F.lit(False))
    called = labels.select("name", F.col("id").alias("b"), F.col("answer").alias("added")).join(added, "added")
    edges = (rules_out.unionByName(called.select("name", "a", "b", F.lit(True).alias("calls")))
             .where(F.col("a") < F.col("name")).select("a", "b", "calls").join(ids.select("b"), "b", "left_semi"))
    # Second labels join only when an earlier name has added what was answered.
    waits = labels.where(F.col("answer").isNotNull()).select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(True).alias("calls"))
    won = N.ordered_leaders(labels.select("id"), edges.unionByName(waits)).where("leader").select("id")
    return cut_lineage(labels.join(won, "id", "left_semi").select("id", "name", "label", "label_tks"))


def _answered(base: DataFrame, leaders: DataFrame, threshold: float) -> DataFrame:
    """``base`` with resolver answers judged by the canon as it stands when their
    name's turn comes: a label that an earlier name added is accepted or rejected
    by its score against the name; other answers give way to the most similar label."""
    proposal = F.col("proposal")
    asked = base.where(proposal.isNotNull()).select("name", proposal["label"].alias("answer"))
    keyed = asked.select("name", sorted_tokens(strong_key(F.col("answer"))).alias("tks"))
    added = leaders.select("id", F.col("label").alias("added"), F.col("label_tks").alias("tks"))
    near = (similarity_join(keyed, "name", "tks", added, "id", "tks", threshold).where(F.col("id") < F.col("name"))
            .join(added.select("id", "added"), "id").groupBy("name")
            .agg(F.min(F.struct((-F.col("score")).alias("low"), F.col("added").alias("label"))).alias("near")))
    known = (asked.join(added.select("id", F.col("added").alias("answer")), "answer").where(F.col("id") < F.col("name"))
             .select("name", F.lit(True).alias("known")).distinct())
    start = F.when(proposal["match"].isNotNull(), F.struct((-proposal["match_score"]).alias("low"), proposal["match"].alias("label")))
    kept = F.when(proposal["pair_score"] >= N.ACCEPT_THRESHOLD, proposal["label"]).otherwise(F.col("rn"))
    judged = F.when(F.col("known") & ~proposal["new"], kept).otherwise(F.least(F.col("near"), start)["label"])
    return (base.join(near, "name", "left").join(known, "name", "left")
            .withColumn("fallback_label", F.coalesce(judged, "fallback_label")).drop("near", "known"))


class Growth:
    """What resolving names in order adds to the canon: the canon it starts from,
    each name's resolution against that, and the names that add a label."""

    def __init__(self, names: DataFrame, decisions: DataFrame, answers: DataFrame,
                 threshold: float = N.MATCH_THRESHOLD, canon: Canon | None = None):
        self.canon = canon or Canon(decisions)
        rn = self.canon.rename(names.select("name").withColumn("rn", F.col("name")), "rn")
        self.base = cut_lineage(_base_resolution(rn, self.canon, decisions, answers, threshold))
        self.leaders = _growth_leaders(self.base, self.canon, threshold)

    def labels(self) -> DataFrame:
        """The grown canon: label and added_by (null for starting labels)."""
        start = self.canon.labels.select("label", F.lit(None).cast("string").alias("added_by"))
        return start.unionByName(self.leaders.select("label", F.col("name").alias("added_by")))


def grown_canon(names: DataFrame, decisions: DataFrame, answers: DataFrame,
                threshold: float = N.MATCH_THRESHOLD) -> DataFrame:
    """The canon after resolving names in order with growth on: label and
    added_by (the name that added it, null for starting labels)."""
    return Growth(names, decisions, answers, threshold).labels()
