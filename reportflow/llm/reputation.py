"""URL filtering by rules and by the reputation of hosts.

Labelled pages give each host a count of bad outcomes. Small counts say little, so a host's
rate is drawn towards that of its registered domain, the domain's towards its suffix's, and
the suffix's towards the overall rate. How strongly is itself estimated from how much the
groups of a level differ (empirical Bayes with beta-binomial counts). A host without labelled
pages has its domain's rate, or its suffix's. A host is blocked when even the lower bound of
its bad rate is above a limit; the bound allows for how little is known of the levels above.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.runtime import materialize, new_workspace

# Suffixes of two labels under which domains are registered, for use without a full list.
TWO_PART_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "gov.uk", "org.uk")
LIMIT = 0.25
DEVIATIONS = 1.645


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(_part(url, 1), upper, upper.lower())


def url_path(url: Column) -> Column:
    """Text between the host and ``?``, ``#`` or the end."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    # The pattern matches every url that has "://"; others, and NULL, give "".
    return F.coalesce(F.regexp_extract(url, r"(?s)\A(?:(?!://).)*+://([^/?#]*+)([^?#]*+)", group), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (``host/path``, verdict) that fits, as a struct; else NULL."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        own, slash, below = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + below)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def read_suffixes(spark: SparkSession, path: str) -> list[str]:
    """The rules of a file in the format of the Public Suffix List."""
    rule = F.regexp_extract("value", r"\A\s*(\S*)", 1)
    return [r[0] for r in spark.read.text(path).select(rule.alias("rule")).where("rule <> '' and rule not like '//%'").distinct().collect()]


def _suffix_labels(name: Column, suffixes: Sequence[str]) -> Column:
    """Number of labels in the longest suffix that a name ends with, 1 if none is listed."""
    found = F.lit(1)
    exceptions = [s[1:] for s in suffixes if s.startswith("!")]
    for n in sorted({s.count(".") + 1 for s in suffixes if "." in s and s[0] != "!"}):
        rules = [s for s in suffixes if s.count(".") + 1 == n and s[0] != "!"]
        tail = F.substring_index(name, ".", -n)
        fits = tail.isin([s for s in rules if s[0] != "*"])
        if any(s[0] == "*" for s in rules):
            fits |= F.substring_index(name, ".", 1 - n).isin([s[2:] for s in rules if s[0] == "*"]) & ~tail.isin(exceptions)
        found = F.when(fits, n).otherwise(found)
    return found


def _groups(host: Column, suffixes: Sequence[str]) -> tuple[Column, Column]:
    """Registered domain and suffix of a host; an address made of numbers is its own domain."""
    name = F.regexp_replace(host, r"\A.*@|:\d*\z|\.\z", "")
    numeric = name.rlike(r"\A[\d.]+\z|\A\[")
    labels = F.split(name, r"\.")
    n = _suffix_labels(name, suffixes)

    def last(count: Column) -> Column:
        return F.array_join(F.slice(labels, -F.least(count, F.size(labels)), count), ".")

    return F.when(numeric, name).otherwise(last(n + 1)), F.when(numeric, "").otherwise(last(n))


def _shrunk(counts: DataFrame, key: str, parents: DataFrame | float, parent: str | None) -> DataFrame:
    """Posterior ``mean`` and ``variance`` of each group of one level.

    Groups without labelled pages have the mean of their parent.
    """
    level = counts.groupBy(key, *([parent] if parent else [])).agg(F.sum("bad").alias("bad"), F.sum("seen").alias("seen"))
    if parent:
        level = level.join(parents.select(parent, F.col("mean").alias("prior"), F.col("variance").alias("doubt")), parent)
    else:
        # Nothing is known of groups without labels here, so they and all below them are left out.
        level = level.where("seen > 0").withColumns({"prior": F.lit(parents), "doubt": F.lit(0.0)})
    # Excess of the groups' spread over that of chance alone, as a correlation within groups.
    spread = F.col("seen") * F.pow(F.col("bad") / F.col("seen") - F.col("prior"), 2) / (F.col("prior") * (1 - F.col("prior")))
    excess, pairs = level.where("seen > 0").agg(F.sum(spread - 1), F.sum(F.col("seen") - 1)).first()
    within = min(max((excess or 0.0) / pairs if pairs else 0.0, 0.001), 0.9)
    strength = 1 / within - 1
    size = F.col("seen") + strength
    mean = (F.col("bad") + strength * F.col("prior")) / size
    # The parent's rate is an estimate too; its variance counts as far as its rate does.
    variance = mean * (1 - mean) / (size + 1) + F.pow(strength / size, 2) * F.col("doubt")
    return level.select(key, mean.alias("mean"), variance.alias("variance"))


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = TWO_PART_SUFFIXES) -> DataFrame:
    """Posterior bad rate of every host in ``outcomes`` (``host``, ``bad`` as boolean).

    A NULL outcome only names a host that is to be rated. Returns ``host``, ``mean`` and
    ``lower``, the mean less 1.645 standard deviations. Rows with an empty or NULL host are
    left out, and so are hosts under whose suffix no page has an outcome.
    """
    domain, suffix = _groups(F.col("host"), suffixes)
    hosts = outcomes.where("host <> ''").groupBy("host").agg(F.count_if("bad").alias("bad"), F.count("bad").alias("seen"))
    counts = materialize(hosts.withColumns({"domain": domain, "suffix": suffix}), new_workspace(outcomes.sparkSession, "hosts"))
    bad, seen = counts.agg(F.sum("bad"), F.sum("seen")).first()
    overall = ((bad or 0) + 0.5) / ((seen or 0) + 1)
    suffixes = _shrunk(counts, "suffix", overall, None)
    domains = _shrunk(counts, "domain", suffixes, "suffix")
    rated = _shrunk(counts, "host", domains, "domain")
    return rated.select("host", "mean", (F.col("mean") - DEVIATIONS * F.sqrt("variance")).alias("lower"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (), limit: float = LIMIT, suffixes: Sequence[str] = TWO_PART_SUFFIXES
) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``).

    ``outcomes`` (``page_id``, ``bad``) labels some of the pages. The longest fitting rule
    decides; without one, ``block`` if the lower bound of the host's bad rate is above
    ``limit``, else ``allow``. Hosts under whose suffix no page is labelled, and urls without a
    host, are allowed. ``suffixes`` are those under which domains are registered, as rules of
    the Public Suffix List (see ``read_suffixes``) spelled like the hosts. Returns ``page_id``,
    ``host``, ``path``, ``rule``, ``verdict`` and ``bad_rate``.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labelled = split.select("page_id", "host").join(outcomes.select("page_id", "bad"), "page_id").select("host", "bad")
    hosts = host_reputation(labelled.union(split.select("host", F.lit(None).cast("boolean"))), suffixes)
    own = F.when(F.col("lower") > limit, "block").otherwise("allow")
    judged = split.join(hosts, "host", "left").withColumn("r", matching_rule(F.col("host"), F.col("path"), rules) if rules else F.lit(None).cast("struct<rule:string,verdict:string>"))
    return judged.select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"), F.coalesce("r.verdict", own).alias("verdict"), F.col("mean").alias("bad_rate")
    )
