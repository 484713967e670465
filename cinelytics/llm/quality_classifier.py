"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled rows. Every path from a root becomes a rule, a
conjunction of bounds on statistics; lasso logistic regression gives most rules no
weight. What remains is one Spark column expression, so scoring needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.sources.stages import written_once

#: Most labelled rows that a model is fitted on, taken in the order of a hash of doc_id.
TRAINING_ROWS = 20_000

TREES, DEPTH, LASSO = 16, 3, 0.001

STATISTICS = (
    "words", "word_length", "distinct_share", "echo_share", "upper_share",
    "digit_share", "bar_share", "exclamation_share", "symbol_share", "line_words",
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``STATISTICS`` as ``stat_*`` columns computed from ``text`` (null: empty)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda mark: F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    visible = F.greatest(F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")), F.lit(1))
    cut = docs.withColumn("stat_list", words)
    size = F.greatest(F.size("stat_list"), F.lit(1))
    pairs = F.arrays_zip(F.slice("stat_list", 1, F.greatest(F.size("stat_list") - 1, F.lit(0))).alias("x"), F.slice("stat_list", 2, size).alias("y"))
    return cut.withColumns(
        {
            "stat_words": F.size("stat_list").cast("double"),
            "stat_word_length": visible / size,
            "stat_distinct_share": F.size(F.array_distinct("stat_list")) / size,
            "stat_echo_share": F.size(F.filter(pairs, lambda pair: pair["x"] == pair["y"])) / size,
            "stat_upper_share": F.length(F.regexp_replace(text, r"\P{Lu}+", "")) / visible,
            "stat_digit_share": F.length(F.regexp_replace(text, r"[^0-9]+", "")) / visible,
            "stat_bar_share": count("|") / size,
            "stat_exclamation_share": count("!") / size,
            "stat_symbol_share": sum((count(mark) for mark in "#$%&*<>"), F.lit(0)) / size,
            "stat_line_words": F.size("stat_list") / (count("\n") + 1),
        }
    ).drop("stat_list")


@dataclass(frozen=True)
class Rule:
    """Bounds that all hold: (statistic, whether it is at most the bound, bound)."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        held = F.lit(True)
        for name, below, bound in self.bounds:
            held &= F.col(f"stat_{name}") <= bound if below else F.col(f"stat_{name}") > bound
        return held.cast("double")


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = sum((F.lit(weight) * rule.column() for rule, weight in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(node, path: tuple[tuple[str, bool, float], ...] = ()) -> set[Rule]:
    """The rules of all paths below a node of a fitted tree."""
    rules = {Rule(path)} if path else set()
    if node.numDescendants():
        name, bound = STATISTICS[node.split().featureIndex()], node.split().threshold()
        rules |= tree_rules(node.leftChild(), (*path, (name, True, bound))) | tree_rules(node.rightChild(), (*path, (name, False, bound)))
    return rules


def fit_rules(rows: DataFrame, seed: int = 7) -> RuleModel:
    """Fit on ``rows`` with the statistics and ``label`` (0 or 1).

    Without rows the score is one half; with one label only, near that label.
    """
    counts = {int(label): n for label, n in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel({0: -3.0, 1: 3.0}.get(next(iter(counts), None), 0.0), {})
    table = VectorAssembler(inputCols=[f"stat_{s}" for s in STATISTICS], outputCol="features").transform(rows).select("label", "features", *(f"stat_{s}" for s in STATISTICS))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, subsamplingRate=0.7, featureSubsetStrategy="onethird", seed=seed).fit(table)
    rules = sorted(set().union(*(tree_rules(tree._call_java("rootNode")) for tree in forest.trees)), key=lambda rule: rule.bounds)
    if not rules:
        return RuleModel(0.0, {})
    flags = rows.select("label", F.array(*(rule.column() for rule in rules)).alias("flags"))
    from pyspark.ml.functions import array_to_vector

    fitted = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(flags.select("label", array_to_vector("flags").alias("features")))
    weights = {rule: float(weight) for rule, weight in zip(rules, fitted.coefficients.toArray()) if weight}
    return RuleModel(float(fitted.intercept), weights)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id's digits; never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit on at most ``most_rows`` labelled documents outside the held-out quarter."""
    known = labels.where("quality in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).select("doc_id", F.col("quality").cast("double").alias("label"))
    rows = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return fit_rules(written_once(rows.select("label", *(f"stat_{s}" for s in STATISTICS)).repartition(4), "quality_rows"))


def score_quality(docs: DataFrame, labels: DataFrame, accept_from: float = 0.7, most_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out, score and predicted for each document of ``docs`` (doc_id, text).

    A null text counts as empty and has a score too. Only the text enters a score.
    Repeated rows each have a result row; other columns are ignored.
    """
    score = learn_quality(docs, labels, most_rows).score()
    scored = text_statistics(docs.select("doc_id", "text")).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= accept_from).cast("int"))


def keep_good_quality(docs: DataFrame, labels: DataFrame, accept_from: float = 0.7, most_rows: int = TRAINING_ROWS) -> DataFrame:
    """The rows of ``docs`` whose text scores ``accept_from`` or more, with all their columns.

    Where no rule could be learnt, as without labels or with good or bad ones only, all rows stay.
    """
    model = learn_quality(docs, labels, most_rows)
    if not model.weights:
        return docs
    return text_statistics(docs.select(F.struct("*").alias("row"), "text")).where(model.score() >= accept_from).select("row.*")
