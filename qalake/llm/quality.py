"""Document quality: text statistics and an ordered list of rules learned from labelled documents.

Sequential covering learns one rule at a time.  A rule grows by the threshold condition that best
separates bad from good among the rows it still covers, then loses trailing conditions that do not
hold up on rows set aside for pruning.  Rows it covers leave, and the next rule is learned from the
rest.  Spark counts the rows of every candidate condition; only those counts, whose number depends
on the features and thresholds and not on the documents, reach the driver.

Everything here is made of built-in functions; no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from qalake.session import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3

#: What rules may ask about, from the columns of `text_statistics`.
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts over whole texts, a row per input row; a null text counts as empty.

    `n_words`, `word_chars` (code points in words), `n_symbols`, `n_upper` (capital letters),
    `n_lines` (lines with a word), `n_dup_lines` (those equal to an earlier one) and
    `n_repeat_words` (words inside three-word windows that occur twice or more in the text).  Other
    columns are not carried, so they may have any names.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    bare = docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("bare", F.btrim("text", F.lit(SPACES)))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = bare.select(
        "id",
        F.when(F.col("bare") == "", F.array().cast("array<string>")).otherwise(F.split("bare", WHITE_SPACE)).alias("words"),
        F.char_length(F.regexp_replace("bare", WHITE_SPACE, "")).alias("word_chars"),
        F.char_length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.char_length(F.regexp_replace("text", r"\P{Lu}+", "")).alias("n_upper"),
        lines.alias("lines"),
    )
    hashed = counted.select(
        "id",
        F.size("words").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_upper",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    starts = F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))
    window = lambda x, i: F.struct(F.xxhash64(x, *(F.get("hashes", i + k) for k in range(1, WINDOW))).alias("window"), i.alias("at"))
    ordered = hashed.withColumn("windows", F.sort_array(F.transform(starts, window))).drop("hashes")
    # Equal windows now stand side by side; keep the places of those with an equal neighbour.
    same = lambda x, k: F.get("windows", k)["window"] == x["window"]
    places = F.transform("windows", lambda x, i: F.when(F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)), x["at"]))
    repeated = ordered.withColumn("places", F.sort_array(F.array_compact(places))).drop("windows")
    # Each repeated window adds its words up to the start of the next one.
    added = F.transform("places", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - at, F.lit(WINDOW))))
    counts = ["n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines"]
    return repeated.select(
        F.col("id").alias(id_column),
        *(F.col(c).cast("long").alias(c) for c in counts),
        F.aggregate(added, F.lit(0), lambda total, n: total + n).cast("long").alias("n_repeat_words"),
    )


@dataclass(frozen=True)
class Condition:
    """`feature` is over the threshold, or at most the threshold."""

    feature: str
    over: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.over else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.over else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    holds = F.lit(True)
    for condition in rule:
        holds = holds & condition.column()
    return holds


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """FOIL's information gain of covering fewer rows, but purer ones."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(labelled: DataFrame, label_column: str = "bad", levels: int = 32, max_rules: int = 8, max_conditions: int = 4, min_precision: float = 0.9, min_support: int = 3) -> list[Rule]:
    """Learn rules that recognise rows whose boolean `label_column` is true.

    `labelled` has the columns of `text_statistics`; rows without a label are left out, and without
    labels of both kinds there are no rules.  Thresholds lie half-way between neighbouring quantiles,
    at `levels` levels and the maximum, of the bad and of the good rows that the rule still covers.  So
    there is one wherever the two kinds part, however rare the bad rows are.  A rule counts if, on the
    third of each kind set aside for pruning, at least `min_precision` of what it covers is bad;
    learning ends with the first that does not.
    """
    known = labelled.where(F.col(label_column).isNotNull())
    rows = known.select(*_inputs(), F.col(label_column).alias("bad"), F.hash(F.to_json(F.struct("*"))).alias("order"))
    left = stored(rows, "labelled")

    def by_kind(rows: DataFrame, columns: dict[str, Column], levels: list[float]) -> Row:
        """Quantiles of each column over the good and over the bad rows, null without such rows."""
        return rows.agg(*(F.percentile_approx(F.when(F.col("bad") == bad, c), levels, 1000).alias(f"{name}_{bad}") for name, c in columns.items() for bad in (False, True))).first()

    def thresholds(covered: DataFrame) -> dict[str, list[float]]:
        quantiles = by_kind(covered, {f: F.expr(f"cast({e} as double)") for f, e in FEATURES.items()}, [k / levels for k in range(levels + 1)])
        values = {f: sorted({*(quantiles[f"{f}_False"] or ()), *(quantiles[f"{f}_True"] or ())}) for f in FEATURES}
        return {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in values.items()}

    def best_condition(covered: DataFrame) -> tuple[float, Condition | None]:
        edges = thresholds(covered)
        step = lambda f: F.size(F.filter(F.array(*map(F.lit, edges[f])).cast("array<double>"), lambda edge: edge < F.expr(FEATURES[f])))
        counts = covered.select("bad", F.posexplode(F.array(*map(step, FEATURES)))).groupBy("pos", "col").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
        best = (0.0, None)
        for at, feature in enumerate(FEATURES):
            own = sorted((r["col"], r["bad"], r["good"]) for r in counts if r["pos"] == at)
            bad_all, good_all = sum(r[1] for r in own), sum(r[2] for r in own)
            bad = good = 0
            for step, b, g in own[:-1]:  # rows up to this step are at most its edge
                bad, good = bad + b, good + g
                for over, x, y in ((False, bad, good), (True, bad_all - bad, good_all - good)):
                    gain = _gain(x, y, bad_all, good_all)
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(feature, over, edges[feature][step]))
        return best

    def pruned(rule: Rule, aside: Column) -> tuple[Rule, int, int]:
        """The beginning of the rule that does best on the rows set aside, with its counts there."""
        kinds = [F.count_if(_holds(rule[: k + 1]) & (F.col("bad") == bad)) for k in range(len(rule)) for bad in (True, False)]
        counts = left.where(aside).agg(*kinds).first()
        worth = [(counts[2 * k] - counts[2 * k + 1]) / max(1, counts[2 * k] + counts[2 * k + 1]) for k in range(len(rule))]
        k = max(range(len(rule)), key=lambda k: (worth[k], -k))
        return rule[: k + 1], counts[2 * k], counts[2 * k + 1]

    rules: list[Rule] = []
    while len(rules) < max_rules:
        cuts = by_kind(left, {"order": F.col("order")}, [1 / 3])
        if any(cut is None for cut in cuts):
            break
        aside = F.col("order") <= F.when(F.col("bad"), cuts["order_True"][0]).otherwise(cuts["order_False"][0])
        rule: Rule = ()
        while len(rule) < max_conditions:
            gain, condition = best_condition(left.where(~aside & _holds(rule)))
            if condition is None:
                break
            rule += (condition,)
        if not rule:
            break
        rule, bad, good = pruned(rule, aside)
        if bad < min_support or bad < min_precision * (bad + good):
            break
        rules.append(rule)
        left = left.where(~_holds(rule))
    return rules


def _inputs() -> list[str]:
    return ["n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words"]


def verdict(rules: list[Rule]) -> Column:
    """One conditional expression over the statistics: false by the first rule that holds, else true."""
    if not rules:
        return F.lit(True)
    decision = F.when(_holds(rules[0]), False)
    for rule in rules[1:]:
        decision = decision.when(_holds(rule), False)
    return decision.otherwise(True)


def fired_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that holds, for reports; null if none does."""
    return F.coalesce(*(F.when(_holds(rule), " and ".join(map(str, rule))) for rule in rules), F.lit(None).cast("string"))
