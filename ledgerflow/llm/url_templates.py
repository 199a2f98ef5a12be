"""URL filter by a tree of path templates.

The paths of a host form a tree of segments.  A segment that takes too many values for
the number of its pages, or that holds a digit, is generalised to a wildcard.  So is one
whose share of blocked pages is about that of its siblings, which merges such branches.
Pages under a rule are the labelled ones, and only they count for these shares.  The purity
of a template, the share of blocked pages among its labelled ones, smoothed towards that of the
templates beside it, decides about its pages that no rule covers.  A template without labelled
pages blocks nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored

#: Purity where no page is labelled.
NEUTRAL = 0.5


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a url; both empty without a scheme."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(F.substring_index(F.substring_index(rest, "#", 1), "?", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none fits.

    A rule ``host/path`` fits the host and its subdomains, below the path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, below = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + below)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def path_templates(pages: DataFrame, max_values: int = 20, max_share: float = 0.3, deviations: float = 3.0,
                   prior_pages: float = 5.0) -> DataFrame:
    """Template and purity of the paths in ``pages`` (host, shape, blocked).

    ``shape`` is a path without its first slash and ``blocked`` is null where no rule applies.  A segment
    with over ``max_values`` values, and over ``max_share`` values a page, is variable.  A branch stays
    apart if its share of blocked pages, among the labelled ones, differs from that of its siblings by
    over ``deviations`` standard errors; one without labelled pages stays apart.  The purity of all
    templates with the same parent counts like ``prior_pages`` labelled pages of each, and ``NEUTRAL``
    like as many of the parent.  Returns host, shape, template, purity and n_labelled, the labelled
    pages of the template.
    """
    leaves = stored(pages.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("blocked").alias("labelled"),
        F.count(F.when(F.col("blocked"), 1)).alias("blocked")).withColumn("leaf", F.md5("shape")), "url-leaves")
    # Digests stand for paths, so that a path of many segments is not repeated for each.
    counts = ["labelled", "blocked"]
    steps = leaves.select("*", F.posexplode(F.split("shape", "/")).alias("level", "segment")).select(
        "host", "leaf", "pages", *counts, "level", "segment", F.md5(F.expr("substring_index(shape, '/', level)")).alias("parent"))
    branches = steps.groupBy("host", "level", "parent", "segment").agg(
        F.sum("pages").alias("n"), F.sum("labelled").alias("known"), F.sum("blocked").alias("bad"))
    parents = branches.groupBy("host", "level", "parent").agg(
        F.count("*").alias("n_values"), F.sum("n").alias("n_all"), F.sum("known").alias("known_all"), F.sum("bad").alias("bad_all"))
    known = F.nullif("known", F.lit(0))
    share = F.col("bad_all") / F.nullif("known_all", F.lit(0))
    variable = (F.col("n_values") > max_values) & (F.col("n_values") > max_share * F.col("n_all"))
    # Null, and so not alike, without labelled pages.
    alike = F.abs(F.col("bad") / known - share) <= deviations * F.sqrt(share * (1 - share) / known)
    names = branches.join(parents, ["host", "level", "parent"]).select(
        "host", "level", "parent", "segment", F.when(variable | alike, "*").otherwise(F.col("segment")).alias("name"))
    named = (steps.join(names, ["host", "level", "parent", "segment"]).groupBy("host", "leaf", *counts)
             .agg(F.array_sort(F.collect_list(F.struct("level", "name"))).alias("path"))
             .withColumn("template", F.concat(F.lit("/"), F.array_join("path.name", "/"))))
    templates = named.groupBy("host", "template").agg(F.sum("labelled").alias("n_labelled"), F.sum("blocked").alias("bad")) \
        .withColumn("above", F.regexp_replace("template", "[^/]*$", ""))

    def purity(bad, labelled, before):
        return (bad + prior_pages * before) / (labelled + prior_pages)

    around = templates.groupBy("host", "above").agg(purity(F.sum("bad"), F.sum("n_labelled"), F.lit(NEUTRAL)).alias("around"))
    judged = templates.join(around, ["host", "above"]).select(
        "host", "template", "n_labelled", purity(F.col("bad"), F.col("n_labelled"), F.col("around")).alias("purity"))
    return (named.select("host", "leaf", "template").join(judged, ["host", "template"])
            .join(leaves.select("host", "leaf", "shape"), ["host", "leaf"]).select("host", "shape", "template", "purity", "n_labelled"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...], reject_from: float = 0.8) -> DataFrame:
    """Judge every row of ``pages`` (any columns, with ``url``) as ``allow`` or ``block``.

    The longest fitting rule decides, or else the template: it is blocked from a purity of
    ``reject_from`` if it has labelled pages.  Adds host, path, rule (null if none fits), verdict, template and purity,
    replacing columns of these names.  A null url has an empty host and path.
    """
    own = ["host", "path", "rule", "verdict", "template", "purity"]
    host, path = split_url(F.col("url"))
    split = pages.drop(*own).withColumn("host", host).withColumn("path", path)
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    shape = F.regexp_replace(F.substring("path", 2, 1 << 30), "[^/0-9]*+[0-9][^/]*+", "*")  # segments with a digit
    judged = split.select("*", rule.alias("rule"), says.alias("says"), shape.alias("shape"))
    templates = stored(path_templates(judged.select("host", "shape", (F.col("says") == "block").alias("blocked"))),
                       "url-templates")
    by_template = F.when((F.col("n_labelled") > 0) & (F.col("purity") >= reject_from), "block").otherwise("allow")
    return (judged.join(templates, ["host", "shape"]).withColumn("verdict", F.coalesce("says", by_template))
            .select(*(c for c in split.columns if c not in own), *own))
