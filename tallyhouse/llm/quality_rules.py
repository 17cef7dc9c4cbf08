"""Quality filter by weak supervision: rules vote or abstain, and their votes are weighed.

No single rule decides. Expectation-maximisation estimates from the votes on the
whole corpus how often each rule is right, and a document stays if its posterior
probability of being good is high enough. Everything is a DataFrame operation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.statistics import STATISTICS, share, with_statistics
from tallyhouse.llm.storage import saved

#: How often a rule is right on good and on bad texts: the start value and the least.
GOOD_START, BAD_START = (0.95, 0.7), (0.4, 0.1)


@dataclass(frozen=True)
class Rule:
    """Votes bad or good where its conditions hold, else abstains."""

    name: str
    bad: Column
    good: Column

    def vote(self) -> Column:
        return F.when(self.bad, -1).when(self.good, 1).otherwise(0)


def default_rules() -> list[Rule]:
    """Rules over the columns of :func:`with_statistics`."""
    def by(name: str, value: Column, good: float, bad: float) -> Rule:
        """Good up to one value, bad from another."""
        return Rule(name, value >= bad, value <= good)

    length, stops = share("word_chars", "n_words"), share("n_stops", "n_words")
    odd = F.coalesce(F.try_divide((F.col("word_chars") - F.col("n_letters")).cast("double"), F.col("word_chars")), F.lit(0.0))
    return [
        by("symbols", share("n_symbols", "n_words"), 0.05, 0.25),
        by("symbol_kinds", F.col("n_symbol_kinds"), 1, 4),
        by("wordless", share("n_wordless", "n_words"), 0.08, 0.2),
        by("other_characters", odd, 0.08, 0.16),
        by("capitals", share("n_capitals", "word_chars"), 0.15, 0.4),
        by("exclamations", share("n_exclaims", "n_words"), 0.05, 0.25),
        by("repeated_phrases", share("n_repeat_words", "n_words"), 0.15, 0.4),
        by("repeated_lines", share("n_dup_lines", "n_lines"), 0.1, 0.4),
        Rule("sentences", stops <= 0.004, stops >= 0.02),
        Rule("word_length", (length < 2) | (length > 15), length.between(3, 10)),
    ]


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and how often each rule is right on good and on bad ones."""

    prior: float
    right_on_good: list[float]
    right_on_bad: list[float]

    def evidence(self) -> tuple[float, list[dict[int, float]]]:
        """Log odds of being good: before any vote, and what each rule's vote adds.

        Abstentions say nothing.
        """
        return math.log(self.prior / (1 - self.prior)), [
            {1: math.log(good / (1 - bad)), -1: math.log((1 - good) / bad), 0: 0.0}
            for good, bad in zip(self.right_on_good, self.right_on_bad, strict=True)]

    def posterior(self, votes: list[Column]) -> Column:
        """Probability that a document is good, from its vote columns."""
        start, added = self.evidence()
        odds = F.lit(start)
        for vote, by in zip(votes, added, strict=True):
            odds = odds + F.when(vote == 1, by[1]).when(vote == -1, by[-1]).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(votes: DataFrame, names: list[str], tolerance: float = 1e-6) -> VoteModel:
    """Estimate a :class:`VoteModel` from vote columns by expectation-maximisation.

    Spark counts all rows by vote pattern. There are at most three to the number
    of rules of those, however many documents vote, and the estimation runs on
    these counts. A rule seldom calls good text bad, but most bad texts break only
    one or two rules; :data:`GOOD_START` and :data:`BAD_START` state this, which
    also tells the two classes apart. Counts are smoothed so that a rule without
    votes keeps its start value.
    """
    patterns = [(row[:-1], row[-1]) for row in votes.groupBy(*names).count().collect()]
    model = VoteModel(0.8, [GOOD_START[0]] * len(names), [BAD_START[0]] * len(names))
    everything = sum(n for _, n in patterns)
    moved = 1.0
    while moved > tolerance:
        start, added = model.evidence()
        good = 0.0
        right, voted = ([[0.0, 0.0] for _ in names] for _ in range(2))  # of each rule: on good, on bad
        for pattern, n in patterns:
            odds = start + sum(by[vote] for by, vote in zip(added, pattern, strict=True))
            p = 1 / (1 + math.exp(-odds))
            good += n * p
            for k, vote in enumerate(pattern):
                if vote:
                    voted[k][0] += n * p
                    voted[k][1] += n * (1 - p)
                    right[k][vote < 0] += n * (p if vote > 0 else 1 - p)

        def rate(k: int, kind: int, start: float, least: float, right=right, voted=voted) -> float:
            return min(0.9999, max(least, (right[k][kind] + 10 * start) / (voted[k][kind] + 10)))

        new = VoteModel(min(0.99, max(0.5, (good + 8) / (everything + 10))),
                        [rate(k, 0, *GOOD_START) for k in range(len(names))],
                        [rate(k, 1, *BAD_START) for k in range(len(names))])
        moved = max(abs(a - b) for a, b in zip(
            [model.prior, *model.right_on_good, *model.right_on_bad],
            [new.prior, *new.right_on_good, *new.right_on_bad], strict=True))
        model = new
    return model


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  rules: list[Rule] | None = None, min_posterior: float = 0.5,
                  min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Statistics, posterior quality and verdict of every row.

    Returns ``key``, a digest of the text (``text_digest``), the statistics,
    ``base_failed`` (fewer than ``min_words`` words, or more than ``max_repeated``
    of them in repeated phrases), ``quality`` (the posterior) and ``kept``. Null
    texts count as empty and fail the base check; repeated rows are judged alike;
    an empty table gives an empty result.
    """
    rules = rules or default_rules()
    names = [f"vote_{rule.name}" for rule in rules]
    facts = with_statistics(docs.select(F.col(key), F.col(text).alias("__text")), "__text").withColumn(
        "text_digest", F.xxhash64("__text")).drop("__text")
    facts = facts.withColumn("base_failed", (F.col("n_words") < min_words)
                             | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    facts = saved(facts.withColumns({name: rule.vote() for name, rule in zip(names, rules, strict=True)}),
                  "quality-votes")
    model = fit_votes(facts, names)
    return (facts.withColumn("quality", model.posterior([F.col(name) for name in names]))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_posterior))
            .select(key, "text_digest", *STATISTICS, "base_failed", "quality", "kept"))


def keep_good_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    kept = judge_quality(docs, key, text, **options).filter("kept").select(
        F.col(key).alias("__key"), F.col("text_digest").alias("__digest")).distinct()
    return docs.join(kept, docs[key].eqNullSafe(kept["__key"])
                     & (F.xxhash64(docs[text]) == kept["__digest"]), "left_semi")
