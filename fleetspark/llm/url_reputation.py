"""Page filtering by rules and by the reputation of hosts, learned from labelled pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.work import Workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: From the widest group of pages to the host; each level is the prior of the next.
LEVELS = ("everywhere", "suffix", "domain", "host")

#: Common public suffixes of two labels, by their last one.
SECOND_LABELS = {
    "ar": "com edu gob net org", "au": "asn com edu gov id net org", "br": "com edu gov net org", "cn": "ac com edu gov net org",
    "hk": "com edu gov net org", "id": "ac co go or sch web", "il": "ac co gov muni net org", "in": "ac co edu firm gen gov ind net org res",
    "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go ne or", "kr": "ac co go ne or re", "mx": "com edu gob net org",
    "my": "com edu gov net org", "nz": "ac co geek gen govt iwi net org school", "ph": "com edu gov net org", "pl": "com edu gov net org",
    "sg": "com edu gov net org", "th": "ac co go in net or", "tr": "bel com edu gen gov net org", "tw": "com edu gov idv net org",
    "ua": "com edu gov in net org", "uk": "ac co gov ltd me net nhs org plc police sch", "za": "ac co gov net org web",
}
SUFFIXES = [f"{second}.{last}" for last, seconds in SECOND_LABELS.items() for second in seconds.split()]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty without a ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct ``verdict``, ``rule`` of the longest rule that fits, else null.

    A rule such as ``("block", "example.com/de/")`` fits its host and all
    subdomains where the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_groups(host: Column) -> dict[str, Column]:
    """The groups that a host belongs to: its registered domain and that domain's suffix.

    The suffix is one of ``SUFFIXES`` or else the last label, and the registered
    domain has one label more.
    """
    two = F.substring_index(host, ".", -2)
    long = two.isin(SUFFIXES)
    return {
        "everywhere": F.lit(""),
        "suffix": F.when(long, two).otherwise(F.substring_index(host, ".", -1)),
        "domain": F.when(long, F.substring_index(host, ".", -3)).otherwise(two),
        "host": host,
    }


def host_reputation(outcomes: DataFrame, z: float = 1.645, weakest: float = 1.0, strongest: float = 1000.0) -> DataFrame:
    """Posterior share of bad pages for every labelled group of hosts.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1; other values and nulls are left
    out).  From the suffix down to the host, the bad pages of a group follow a
    beta-binomial distribution whose mean is the posterior mean of the group above.
    The strength of that prior is estimated from how much the groups of a level
    scatter around the means above them (method of moments), between ``weakest``
    and ``strongest`` pages.  Returns ``level``, ``name``, ``n``, ``mean`` and
    ``low``, the lower end of the posterior's one-sided interval of ``z`` standard
    deviations.  No labelled page gives no rows.
    """
    ws = Workspace(outcomes.sparkSession, "host-reputation")
    counts = (
        outcomes.where(F.col("bad").isin(0, 1)).groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
        .select("n", "bad", *(c.alias(k) for k, c in host_groups(F.col("host")).items()))
    )
    counts = ws.save(counts, "counts")
    above, out = None, None
    for i, level in enumerate(LEVELS):
        keys = [LEVELS[i - 1]] * (i > 0) + [level]
        here = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if above is None:
            here = here.withColumns({"prior": F.lit(0.5), "strength": F.lit(2.0)})
        else:
            here = here.join(above.select(F.col("name").alias(keys[0]), F.col("mean").alias("prior")), keys[0])
            spread = F.col("prior") * (1 - F.col("prior"))
            # E[(share - prior)^2] = spread * (1 + (n - 1) * rho) / n with rho = 1 / (strength + 1)
            square = F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2) * F.col("n")
            rho = F.try_divide(F.sum(square - spread), F.sum(spread * (F.col("n") - 1)))
            strength = F.least(F.lit(strongest), F.greatest(F.lit(weakest), F.when(rho > 0, 1 / rho - 1).otherwise(strongest)))
            here = here.withColumn("strength", here.agg(strength.alias("strength")).scalar())
        a = F.col("bad") + F.col("prior") * F.col("strength")
        total = F.col("n") + F.col("strength")
        mean = a / total
        above = ws.save(here.select(
            F.lit(level).alias("level"), F.col(level).alias("name"), "n", mean.alias("mean"),
            F.greatest(F.lit(0.0), mean - z * F.sqrt(mean * (1 - mean) / (total + 1))).alias("low"),
        ), level)
        out = above if out is None else out.unionByName(above)
    return out


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (),
                most_bad: float = 0.5, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every page by its rule, or else by the reputation of its host.

    ``rules`` are pairs of ``allow`` or ``block`` and ``host/path``.  A page
    without a rule is blocked when the lower posterior bound of its host's share of
    bad pages exceeds ``most_bad``; hosts without labelled pages are judged by
    their registered domain, then by the suffix, then by all pages.  ``outcomes``
    is described at :func:`host_reputation`.  Returns ``id``, ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict`` for each page.  Null URLs and
    URLs without ``://`` have an empty host and path.  Other columns are ignored.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    bounds = host_reputation(outcomes).select("level", "name", "low")
    # Each host is judged once, before its pages are joined.
    hosts = rows.where("fit is null").select("host").distinct()
    for level in LEVELS[1:]:
        known = bounds.where(F.col("level") == level).select(F.col("name").alias(f"{level}_name"), F.col("low").alias(f"{level}_low"))
        hosts = hosts.join(known, host_groups(F.col("host"))[level] == F.col(f"{level}_name"), "left")
    anywhere = bounds.where(F.col("level") == LEVELS[0]).agg(F.max("low")).scalar()
    low = F.coalesce(*(f"{level}_low" for level in reversed(LEVELS[1:])), anywhere, F.lit(0.0))
    blocked = hosts.where(low > most_bad).select("host", F.lit("block").alias("judged"))
    return rows.join(blocked, "host", "left").select(
        "id", "host", "path", "fit.rule", F.coalesce("fit.verdict", "judged", F.lit("allow")).alias("verdict"))
