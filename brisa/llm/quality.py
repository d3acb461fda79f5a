"""Scores text quality with a sparse ensemble of readable rules.

Shallow trees are grown on statistics of labelled texts. Every path from a
root to a node becomes a rule: a conjunction such as "symbols above 3% and
few distinct words". A logistic regression with an L1 penalty weighs the
rules and drops most of them. What remains compiles into one column
expression, so scoring is a plain projection.

Defined results: null and empty texts have all statistics at zero and are
scored like any other; rows are scored one by one, so repeated rows agree;
labels without a document, or null, are left out of training; with labels of
one class only, every score is that class's share.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.llm.tables import RunTables

#: Labelled rows that training reads at most: those with the lowest hashes.
TRAINING_ROWS = 15_000
TREES, DEPTH, PENALTY, SEED = 12, 3, 0.001, 17
KEEP_FROM = 0.3


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text, each a share or a mean between texts of any length."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    chars = F.greatest(F.length(text), F.lit(1))
    count = F.greatest(F.size(words), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    return {
        "symbols": share(r"[^\p{L}\p{N}\s.,]"),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"[0-9]"),
        "stops": F.regexp_count(text, F.lit(r"\.")) / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "word_length": F.length(text) / count,
        "words": F.log1p(F.size(words)),
    }


@dataclass(frozen=True)
class Rule:
    """True where each (statistic, is above, threshold) holds."""

    parts: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        held = F.lit(True)
        for name, above, threshold in self.parts:
            held &= F.col(name) > threshold if above else F.col(name) <= threshold
        return held


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Chance of label 1, from columns named like the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(node, names: list[str], parts: tuple = ()) -> list[Rule]:
    """The rules of a tree's nodes, each statistic bounded once per side."""
    found = [Rule(parts)] if parts else []
    if node.subtreeDepth() == 0:
        return found
    name, threshold = names[node.split().featureIndex()], node.split().threshold()
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        others = tuple(p for p in parts if p[:2] != (name, above))
        found += _paths(child, names, tuple(sorted((*others, (name, above, threshold)))))
    return found


def fit_rules(rows: DataFrame) -> RuleModel:
    """Learn from rows with the statistics and a ``label`` of 0 or 1."""
    names = [c for c in rows.columns if c != "label"]
    # The sample is small and bounded. In one sorted partition the trees draw
    # the same rows in every run.
    rows = (rows.select(*names, F.col("label").cast("double").alias("label"))
            .repartition(1).sortWithinPartitions("label", *names).cache())
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        share = next(iter(seen), 0.5)
        return RuleModel(50.0 * (2 * share - 1), ())
    table = VectorAssembler(inputCols=names, outputCol="statistics").transform(rows)
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, seed=SEED,
                                    featureSubsetStrategy="onethird").fit(table)
    rules = sorted({r for tree in forest.trees for r in _paths(tree._call_java("rootNode"), names)},
                   key=lambda r: r.parts)
    held = rows.select("label", *(r.column().cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    matrix = VectorAssembler(inputCols=held.columns[1:], outputCol="rules").transform(held)
    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                               maxIter=60).fit(matrix)
    rows.unpersist()
    return RuleModel(float(lasso.intercept), tuple(
        (rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray()) if w))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) per document; predicted is 1 from a
    score of ``KEEP_FROM``."""
    run = RunTables(documents.sparkSession, "quality")
    stats = statistics(F.col("text"))
    table = run.keep(documents.select("doc_id", *(c.cast("double").alias(n) for n, c in stats.items())), "statistics")
    model = fit_rules(training_rows(table, labels))
    return table.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def training_rows(table: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of a bounded sample of labelled documents, with labels."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    return table.join(chosen, "doc_id").drop("doc_id")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality is predicted as 1, with their own columns."""
    names = documents.columns
    stats = F.struct(*(c.cast("double").alias(n) for n, c in statistics(F.col("text")).items()))
    sample = (labels.select("doc_id").distinct())
    model = fit_rules(training_rows(
        documents.join(sample, "doc_id", "left_semi").select("doc_id", stats.alias("s")).select("doc_id", "s.*"),
        labels))
    wrapped = documents.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), stats.alias("s"))
    return (wrapped.select("row", "s.*").where(model.score() >= KEEP_FROM).select("row.*"))
