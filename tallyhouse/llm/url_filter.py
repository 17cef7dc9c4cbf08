"""Allow or block web addresses by a list of hosts and paths.

A blocked Bloom filter of the listed addresses lets only possible hits through to
an exact join, so a long list costs little for the many addresses it lacks.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bloom import BlockedBloom


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path, both empty for a null or an address without ``://``.

    The host ends at the first ``/``, ``?`` or ``#``, with A-Z in lower case; the
    path at the first ``?`` or ``#``.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, which replace columns so named.

    ``rules`` has ``rule``, a canonical address such as ``example.com/en/``, and
    ``verdict``, allow or block. A rule holds for its host and all subdomains where
    the path starts with the rule's. The longest rule wins, of equally long ones
    the one with the longer host; a rule listed with both verdicts blocks. An
    address without a rule gets a null rule and the verdict ``otherwise``.
    """
    rules = rules.dropna().groupBy("rule").agg(F.max("verdict").alias("verdict"))
    lengths = [row[0] for row in rules.select(
        F.length("rule") - F.instr("rule", "/") + 1).distinct().collect()]
    bloom = pages.sparkSession.sparkContext.broadcast(BlockedBloom.of(rules.select(F.xxhash64("rule"))))

    def possible(keys: pa.Array) -> pa.Array:
        return pa.array(bloom.value.passes(keys.to_numpy(zero_copy_only=False)))

    host, path = url_parts(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in lengths]
                              or [F.lit(None).cast("string")]), lambda start: start.isNotNull())
    keys = (pages.select("host", "path").filter("host != ''").distinct()
            .select("host", "path", F.explode(domains).alias("domain"), starts.alias("starts"))
            .select("host", "path", "domain", F.explode("starts").alias("start"))
            .select("host", "path", F.length("domain").alias("width"), F.concat("domain", "start").alias("rule")))
    hits = keys.filter(F.arrow_udf(possible, "boolean")(F.xxhash64("rule")))
    best = (hits.join(rules, "rule").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule"), "width", "rule", "verdict")).alias("__best"))
            .select(F.col("host").alias("__host"), F.col("path").alias("__path"), "__best"))
    return (pages.join(best, (pages["host"] == best["__host"]) & (pages["path"] == best["__path"]), "left")
            .withColumns({"rule": F.col("__best.rule"),
                          "verdict": F.coalesce("__best.verdict", F.lit(otherwise))})
            .drop("__host", "__path", "__best"))
