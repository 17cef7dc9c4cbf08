"""Quality classifier: a sparse ensemble of rules over text statistics.

Small decision trees propose conjunctions such as "few symbols and long words".
A logistic regression with an L1 penalty keeps the useful ones, and the result is
compiled into one Spark column expression, so that scoring needs no Python.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.statistics import share
from tallyhouse.llm.storage import saved
#: Inputs of the rules.
FEATURES = ["log_words", "word_length", "symbols", "stops", "exclaims", "capitals", "repeated_lines",
            "repeated_phrases", "line_words"]
#: Partitions of the bounded table of examples.
PARTS = 2


def with_features(docs: DataFrame) -> DataFrame:
    """Add :data:`FEATURES`, which describe the text alone, to rows that have its statistics."""
    return docs.withColumns({
        "log_words": F.log1p("n_words"),
        "word_length": share("word_chars", "n_words"),
        "symbols": share("n_symbols", "n_words"),
        "stops": share("n_stops", "n_words"),
        "exclaims": share("n_exclaims", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_phrases": share("n_repeat_words", "n_words"),
        "line_words": share("n_words", "n_lines"),
    })


@dataclass(frozen=True, order=True)
class Condition:
    """``feature <= bound``, or ``feature > bound`` if ``above``."""

    feature: str
    above: bool
    bound: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.bound if self.above else value <= self.bound


Rule = tuple[Condition, ...]


def rule_column(rule: Rule) -> Column:
    """True where all conditions of the rule hold."""
    column = rule[0].column()
    for condition in rule[1:]:
        column = column & condition.column()
    return column


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """All paths from the root of the trees to an inner node or leaf, as rules.

    ``description`` is Spark ML's text form of a tree or forest, in which each
    branch names its condition and is indented below its parent's.
    """
    rules: set[Rule] = set()
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if line.lstrip().startswith("Tree"):
            path = []
        if found := re.search(r"\(feature (\d+) (<=|>) (\S+)\)", line):
            path = [step for step in path if step[0] < depth]
            path.append((depth, Condition(names[int(found[1])], found[2] == ">", float(found[3]))))
            rules.add(tuple(sorted({condition for _, condition in path})))
    return sorted(rules)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the probability of label 1."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The score of a row that has the features."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(rule_column(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rule_ensemble(examples: DataFrame, label: str = "label", max_rows: int = 40_000, trees: int = 24,
                      depth: int = 3, penalty: float = 0.0005, seed: int = 7) -> RuleEnsemble:
    """Learn a :class:`RuleEnsemble` from rows with features and a 0/1 label.

    At most about ``max_rows`` examples are used, drawn by a hash of their
    features, so the same rows give the same model. Rows without a label are
    left out. If all labels are equal, or there are none, the score is a constant.
    """
    examples = examples.filter(F.col(label).isin(0, 1)).withColumn(label, F.col(label).cast("double"))
    n, positive = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum(label), F.lit(0.0))).first()
    if positive in (0, n):
        return RuleEnsemble(math.log((positive + 1) / (n - positive + 1)), {})
    if n > max_rows:
        drawn = F.pmod(F.xxhash64(*FEATURES), F.lit(1_000_000))
        examples = examples.filter(drawn < 1_000_000 * max_rows // n)
    # Both fits read their inputs many times, so those are computed once.
    examples = saved(examples.select(label, *FEATURES), "classifier-examples").coalesce(PARTS)

    def inputs(columns: Iterable[Column]) -> DataFrame:
        table = saved(examples.select(label, F.array(*[c.cast("double") for c in columns]).alias("values")),
                      "classifier-inputs")
        return table.select(label, array_to_vector("values").alias("features"))

    forest = RandomForestClassifier(labelCol=label, numTrees=trees, maxDepth=depth,
                                    featureSubsetStrategy="onethird", seed=seed).fit(inputs(map(F.col, FEATURES)))
    rules = tree_rules(forest.toDebugString, FEATURES)
    weighed = LogisticRegression(labelCol=label, elasticNetParam=1.0, regParam=penalty, maxIter=60,
                                 standardization=False).fit(inputs(rule_column(rule) for rule in rules))
    weights = {rule: float(w) for rule, w in zip(rules, weighed.coefficients, strict=True) if w}
    return RuleEnsemble(float(weighed.intercept), weights)
