"""Decides which pages to keep by the reputation of their hosts, on built-in Spark SQL functions.

Labelled pages give each host a count of bad outcomes. Counts are shrunk by beta-binomial priors from host to registered
domain to suffix: each level's prior mean is the posterior mean of the level above, and its weight is estimated from how
much rates differ within that level. A page is blocked when the lower bound of its host's bad rate is above a limit.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.tables import materialize

#: Suffixes below which domains are registered, as publicsuffix.org lists them (Mozilla Public License 2.0).
SUFFIX_FILE = Path(__file__).with_name("data") / "public_suffix_list.dat"

#: Fixed rules: host and path, and the verdict of all pages of the host and its subdomains whose path starts so.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path, each empty if the url is null or has no `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.concat(F.lit("x"), url), "://", 1))
    rest = F.coalesce(F.substring(url, F.length(rest) + 3, F.length(url)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        found = found.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest), rule)
    return found


def suffix_rules() -> list[tuple[str, bool, int]]:
    """The end of a host name, whether its rule is an exception, and how many labels the suffix of such hosts has."""
    rules = set()
    for line in SUFFIX_FILE.read_text(encoding="utf-8").splitlines():
        if line.strip() and not line.startswith("//"):
            rule = line.split()[0]
            end = rule.removeprefix("!").removeprefix("*.")
            labels = rule.count(".") + (not rule.startswith("!"))
            rules |= {(name, rule.startswith("!"), labels) for name in (end, end.encode("idna").decode())}
    return sorted(rules)


def with_domain(hosts: DataFrame) -> DataFrame:
    """Adds suffix and domain (the suffix and one more label) to distinct hosts; a suffix that isn't listed has one label."""
    rules = suffix_rules()
    longest = max(end.count(".") + 1 for end, _, _ in rules)
    name = F.regexp_extract("host", r"([^@:]*)(?::[0-9]*)?$", 1)
    labels = F.size(F.split("name", r"\."))
    ends = F.expr(f"transform(sequence(1, least(labels, {longest})), n -> substring_index(name, '.', -n))")
    each = hosts.withColumn("name", name).withColumn("labels", labels).withColumn("end", F.explode(ends))
    listed = F.broadcast(hosts.sparkSession.createDataFrame(rules, "end string, exception boolean, length int"))
    fits = F.when(F.col("length") <= F.col("labels"), F.struct("exception", "length"))
    found = each.join(listed, "end", "left").groupBy(*hosts.columns, "name").agg(F.coalesce(F.max(fits)["length"], F.lit(1)).alias("length"))
    cut = lambda more: F.expr(f"substring_index(name, '.', -length - {more})")
    return found.select(*hosts.columns, cut(0).alias("suffix"), cut(1).alias("domain"))


def _prior_weight(units: DataFrame, mean: str) -> float:
    """Pseudo-count of the beta prior around `mean`, by moments: few when the units' rates differ more than chance has it."""
    spread = F.col(mean) * (1 - F.col(mean))
    over = F.sum(F.pow(F.col("bad") - F.col("n") * F.col(mean), 2) - F.col("n") * spread)
    row = units.filter("n > 0").agg((over / F.nullif(F.sum(F.col("n") * (F.col("n") - 1) * spread), F.lit(0.0))).alias("r")).first()
    correlation = min(max(row["r"] if row["r"] is not None else 0.0, 0.001), 0.5)
    return 1 / correlation - 1


def host_reputation(pages: DataFrame, outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """One row per host: n and bad (labelled pages), bad_rate (posterior mean) and its lower bound, bad_rate_low.

    pages has page_id and host, outcomes page_id and bad (0 or 1; null: no label). Without any label all rates are 0.5.
    """
    labels = outcomes.filter("bad IS NOT NULL AND page_id IS NOT NULL").groupBy("page_id").agg(F.max("bad").alias("bad"))
    hosts = pages.join(labels, "page_id", "left").groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = materialize(with_domain(hosts), "hosts")
    sums = lambda df, *by: df.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    parent = None
    for level, keys in (("suffix", ["suffix"]), ("domain", ["suffix", "domain"]), ("host", ["suffix", "domain", "host"])):
        units = sums(hosts, *keys)
        units = units.withColumn("mean", F.lit(((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2))) if parent is None else units.join(parent, keys[:-1])
        weight = _prior_weight(units, "mean")
        posterior = (weight * F.col("mean") + F.col("bad")) / (weight + F.col("n"))
        parent = units.select(*keys, posterior.alias("mean")) if level != "host" else units.select("host", "n", "bad", posterior.alias("bad_rate"), (F.col("n") + weight).alias("w"))
    low = F.greatest(F.lit(0.0), F.col("bad_rate") - z * F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("w") + 1)))
    return parent.select("host", "n", "bad", "bad_rate", low.alias("bad_rate_low"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] | None = None, limit: float = 0.1) -> DataFrame:
    """page_id, host, path, rule (the longest that fits, or null) and verdict of every page, with its host's reputation.

    A rule's verdict holds before the reputation's. Repeated rows are judged alike; a page without host shares the
    reputation of all such pages.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col("url"))
    located = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = host_reputation(located, outcomes)
    judged = located.join(known, "host", "left").withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = reduce(lambda c, x: c.when(F.col("rule") == x[0], x[1]), rules.items(), F.when(F.lit(False), F.lit("")))
    verdict = F.coalesce(ruled, F.when(F.col("bad_rate_low") > limit, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "n", "bad_rate", "bad_rate_low")
