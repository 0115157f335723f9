"""URL filtering by host rules and by a tree of path templates.

Curated rules (host suffix and path prefix) decide the URLs that they fit. For all
others, each host's paths are generalised into templates: going down from the root,
a path segment that many pages of its branch share stays literal, all the others
become one wildcard. Pages decided by rules serve as labels. Sibling templates whose
blocked shares do not differ statistically are judged together, and a template is
rejected when its smoothed blocked share exceeds a threshold. Templates without labels
on their host are judged by the same template elsewhere, then by their domain.
Everything is built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SALTS = 16


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or when null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """(name, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _salt() -> Column:
    """Spreads the pages of one busy host over several join keys."""
    return F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")


def path_templates(pages: DataFrame, min_share: float = 0.02, min_pages: int = 2) -> DataFrame:
    """Add ``template`` to rows that have ``id``, ``host`` and ``path``.

    A segment stays literal where at least ``min_pages`` pages and a share of
    ``min_share`` of its branch have it, so a branch has at most 1/``min_share``
    literal children however many pages its host has. The template has as many
    segments as the path.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/", -1)
    pages = pages.select("*", segments.alias("_segments"), F.lit("").alias("template"), _salt().alias("_salt"))
    level, placed = 0, None
    while placed is None or not pages.isEmpty():
        step = F.get("_segments", F.lit(level))
        children = pages.groupBy("host", "template", step.alias("_step")).agg(F.count("*").alias("_n"))
        branches = children.groupBy("host", "template").agg(F.sum("_n").alias("_all")).where(F.col("_all") >= min_pages)
        # Only children that could stay literal are kept, so few rows meet per branch.
        literal = (children.where(F.col("_n") >= min_pages).join(branches, ["host", "template"])
                   .where(F.col("_n") >= min_share * F.col("_all"))
                   .groupBy("host", "template").agg(F.collect_set("_step").alias("_found")))
        shared = (branches.join(literal, ["host", "template"], "left")
                  .select("host", "template", F.coalesce("_found", F.array().cast("array<string>")).alias("_literal"),
                          F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")))
        pages = pages.join(shared, ["host", "template", "_salt"], "left")
        # No segment of a page that is alone in its branch can stay literal.
        alone, rest = F.col("_literal").isNull(), F.size("_segments") - level
        below = F.when(alone, F.expr(f"repeat('/*', size(_segments) - {level})")).otherwise(
            F.concat(F.lit("/"), F.when(F.array_contains("_literal", step), step).otherwise("*")))
        pages = pages.withColumns({"template": F.concat("template", below), "_deeper": ~alone & (rest > 1)})
        # Stored, since the next level reads these rows twice.
        pages = materialize(pages.drop("_literal"), "url-templates")
        ended = pages.where("not _deeper").drop("_segments", "_salt", "_deeper")
        placed = ended if placed is None else placed.unionByName(ended)
        pages, level = pages.where("_deeper").drop("_deeper"), level + 1
    return placed


def _domains(host: Column) -> Column:
    """The host and its parent domains, without top-level ones."""
    names = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(names) - 1, F.lit(1))),
                       lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))


def judge_templates(pages: DataFrame, z: float = 1.96, smoothing: float = 1.0, max_blocked: float = 0.8) -> DataFrame:
    """(host, template, blocked_share, rejected) from rows with ``host``, ``template`` and a
    ``label`` of allow, block or null.

    Labelled siblings within ``z`` standard errors of their parent's blocked share are
    merged and share their counts. A template without labels on its host has the share of
    the same template on all hosts, else that of the host or its nearest parent domain
    with labels, else one half.
    """
    def purity(n: Column, bad: Column) -> Column:
        return (bad + smoothing) / (n + 2 * smoothing)

    counts = (pages.groupBy("host", "template")
              .agg(F.count("label").alias("n"), F.count(F.when(F.col("label") == "block", 1)).alias("bad"))
              .withColumn("parent", F.regexp_replace("template", "/[^/]*$", "")))
    labelled = counts.where("n > 0")
    parents = labelled.groupBy("host", "parent").agg(F.sum("n").alias("_n"), F.sum("bad").alias("_bad"))
    share = F.col("_bad") / F.col("_n")
    error = F.sqrt(share * (1 - share) / F.col("n"))
    similar = F.abs(F.col("bad") / F.col("n") - share) <= z * error
    siblings = labelled.join(parents, ["host", "parent"]).withColumn("similar", similar)
    merged = (siblings.where("similar").groupBy("host", "parent")
              .agg(F.sum("n").alias("_mn"), F.sum("bad").alias("_mbad")))
    n = F.when(F.col("similar"), F.col("_mn")).otherwise(F.col("n"))
    bad = F.when(F.col("similar"), F.col("_mbad")).otherwise(F.col("bad"))
    known = siblings.join(merged, ["host", "parent"], "left").select("host", "template", purity(n, bad).alias("blocked_share"))

    # Many hosts share a template or a domain, so these joins are spread over several keys.
    salt = F.pmod(F.xxhash64("host"), F.lit(SALTS)).cast("int").alias("_salt")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    everywhere = labelled.groupBy("template").agg(purity(F.sum("n"), F.sum("bad")).alias("_everywhere")).select("*", salts)
    domains = (labelled.groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
               .select(F.explode(_domains(F.col("host"))).alias("_domain"), "n", "bad")
               .groupBy("_domain").agg(purity(F.sum("n"), F.sum("bad")).alias("_share")).select("*", salts))
    # Without a host there is no URL to judge.
    unknown = counts.where("n = 0").select("host", "template", salt)
    nearest = (unknown.where("host != ''").select("host", "_salt").distinct()
               .select("host", "_salt", F.explode(_domains(F.col("host"))).alias("_domain")).join(domains, ["_domain", "_salt"])
               .groupBy("host").agg(F.max_by("_share", F.length("_domain")).alias("_nearest")))
    guessed = (unknown.join(everywhere, ["template", "_salt"], "left").join(nearest, "host", "left")
               .select("host", "template", F.when(F.col("host") != "", F.coalesce("_everywhere", "_nearest")).alias("_guess"))
               .select("host", "template", F.coalesce("_guess", F.lit(0.5)).alias("blocked_share")))
    return known.unionByName(guessed).withColumn("rejected", F.col("blocked_share") > max_blocked)


def filter_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES, id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, template, blocked_share), one row per input row.

    The longest fitting rule decides; without one the URL's template does. Null URLs
    and URLs without ``://`` have an empty host and path and fit no rule.
    """
    host, path = host_and_path(F.col("_url"))
    parsed = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("_url"))
              .select("id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path")))
    parsed = parsed.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    parsed = parsed.select("id", "host", "path", F.col("_rule.name").alias("rule"), F.col("_rule.verdict").alias("label"))
    placed = path_templates(parsed)
    judged = judge_templates(placed).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    placed = placed.withColumn("_salt", _salt())
    by_method = F.when(F.col("rejected"), "block").otherwise("allow")
    return (placed.join(judged, ["host", "template", "_salt"], "left")
            .select("id", "host", "path", "rule", F.coalesce("label", by_method).alias("verdict"), "template", "blocked_share"))
