"""Allow and block rules for URLs, carried over to aliases.

A rule names a host (subdomains included) and the beginning of a path; the
longest fitting rule decides. Pages without a rule of their own take the decision
of their aliases: URLs joined by redirects or canonical links are one page, so
the connected components of those edges share it. An explicit allow of any alias
outranks every block; with no decision at all a page is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.tables import load_table

CANONICAL_LINK = r'(?is)<link\b(?=[^>]*\brel\s*=\s*["\']?canonical\b)[^>]*\bhref\s*=\s*["\']?([^"\'\s>]+)'
REFRESH_TARGET = (r'(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["\']?refresh\b)[^>]*\bcontent\s*=\s*'
                  r'["\'][^"\'>]*?url\s*=\s*([^"\'\s>]+)')

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _after_scheme(url: Column) -> Column:
    place = F.instr(url, "://")
    return F.when(place > 0, F.substring(url, place + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty without a scheme."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _address(url: Column) -> Column:
    """The resource a URL names: scheme and fragment do not change it."""
    rest = F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^#]*)", 1)
    return F.concat(url_host(url), F.when(rest == "", "/").otherwise(rest))


def resolve_link(target: Column, page: Column) -> Column:
    """The full URL that a link ``target`` names on the page with URL ``page``: relative
    targets begin at the page's folder, ``?`` ones at the page, and ``.`` and ``..`` are
    followed. Full URLs stay as they are."""
    root, path = F.regexp_extract(page, r"^([^/?#]*://[^/?#]*)", 1), url_path(page)
    place, rest = F.regexp_extract(target, r"^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"(?s)^(.*/)", 1))
    steps = F.split(F.when(place.startswith("/"), place).otherwise(F.concat(folder, place)), "/")
    walked = F.aggregate(
        F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"),
        lambda kept, step: F.when(step == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))))
        .when(step == ".", kept).otherwise(F.array_append(kept, step)))
    ends_in_folder = F.element_at(steps, -1).isin(".", "..") & (F.size(walked) > 0)
    walked_path = F.concat(F.lit("/"), F.array_join(walked, "/"), F.when(ends_in_folder, "/").otherwise(""))
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("#"), page)
            .otherwise(F.concat(root, F.when(place == "", path).otherwise(walked_path), rest)))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(source, target)`` URLs of canonical links and refresh redirects found in
    the pages, with ``&amp;`` decoded and relative targets resolved against the page's URL."""
    url, html = F.col(url_col), F.col(html_col)
    targets = F.array(F.regexp_extract(html, CANONICAL_LINK, 1), F.regexp_extract(html, REFRESH_TARGET, 1))
    found = (pages.where(html.rlike(r"(?i)canonical|http-equiv"))
             .select(url.alias("source"), F.explode(targets).alias("target")).where("target != ''"))
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    return found.select("source", resolve_link(target, F.col("source")).alias("target"))


def match_rules(pages: DataFrame, rules: DataFrame, key: list[str]) -> DataFrame:
    """The longest rule for each ``key`` of ``pages`` (columns ``host``, ``path``):
    ``rule`` and ``decision``. Each host is looked up with its parent domains, so
    the rules may be as many as the pages. Equally long rules cannot both fit."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (pages.select(*key, "path", F.explode(domains).alias("_domain"))
               .join(rules.select(F.col("host").alias("_domain"), F.col("path").alias("_start"), "decision"),
                     "_domain")
               .where(F.col("path").startswith(F.col("_start"))))
    rule = F.concat("_domain", "_start")
    best = F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"), "decision")).alias("_best")
    return fitting.groupBy(*key).agg(best).select(*key, "_best.rule", "_best.decision")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``decision`` (allow or block), ``links``
    the redirects and canonical links as ``source`` and ``target`` URLs; targets
    need not be among the pages and carry decisions too. Null URLs and URLs
    without a scheme have an empty host and path, fit no rule and are allowed.
    Repeated rows are judged alike."""
    named = pages.select(F.col(id_col), F.col(url_col).alias("_url"),
                         F.coalesce(url_host(F.col(url_col)), F.lit("")).alias("host"),
                         F.coalesce(url_path(F.col(url_col)), F.lit("")).alias("path"),
                         _address(F.col(url_col)).alias("_address"))
    edges = links.where("source is not null and target is not null").select(
        _address(F.col("source")).alias("a"), _address(F.col("target")).alias("b"))
    members = connected_components(edges.where("a != '/' and b != '/'"))

    places = named.select("host", "path").unionByName(
        members.select(F.regexp_extract("node", r"^([^/?#]*)", 1).alias("host"),
                       F.regexp_extract("node", r"^[^/?#]*([^?#]*)", 1).alias("path"))).distinct()
    decided = match_rules(places, rules, ["host", "path"])

    aliases = members.select("component", F.regexp_extract("node", r"^([^/?#]*)", 1).alias("host"),
                             F.regexp_extract("node", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    inherited = (aliases.join(decided, ["host", "path"]).groupBy("component")
                 .agg(F.min("decision").alias("_inherited")))  # "allow" sorts before "block"
    by_address = members.join(inherited, "component").select(F.col("node").alias("_address"), "_inherited")
    return (named.join(decided, ["host", "path"], "left").join(by_address, "_address", "left")
            .select(id_col, "host", "path", "rule",
                    F.coalesce("decision", "_inherited", F.lit("allow")).alias("verdict")))


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL under the default rules."""
    pages = load_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(RULES, "host string, path string, decision string")
    return judge_urls(pages, rules, page_links(pages))
