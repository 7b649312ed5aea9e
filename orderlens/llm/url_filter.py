"""Path-template tree: judge urls by the templates that their paths follow.

Fixed rules decide the urls they fit. The others are judged by the method: per
host, a path is read level by level to its end; a segment that few of the host's pages
share is variable and becomes a wildcard. The rules' verdicts label the
templates. Branches of a host whose block rates a test of their counts can't tell
apart are merged, so that a thin branch borrows the evidence of its kind; a template is rejected when its
smoothed share of blocked labels reaches `reject_at`. Templates without any
label fall back to the same template on other hosts, then to the overall rate.

A NULL url, or one without `://`, has an empty host and path and is judged like
any other. Repeated rows get the same verdict. Only page_id and url are read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import ascii_lower, settled


#: Standard errors by which two block rates must differ to be told apart.
SURE = 1.96


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host, with all its subdomains, under a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0))
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(rules: list[UrlRule], value) -> Column:
    fits = [F.when((F.col("host") == r.host) | F.col("host").endswith("." + r.host),
                   F.when(F.col("path").startswith(r.path), F.lit(value(r))))
            for r in sorted(rules, key=lambda r: (-len(r.text), r.text))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _levels(path: Column) -> Column:
    """The segments of a path. Numbers and long codes with digits are variable
    whatever their count."""
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.when(
        s.rlike("^[0-9]+$") | (s.rlike("[0-9]") & (F.length(s) >= 12)), "*").otherwise(s))


def _with_templates(paths: DataFrame, min_pages: int) -> DataFrame:
    """The rows (host, levels, n pages) with their templates, grown level by level."""
    rest, grown, level = paths.withColumn("template", F.lit("")), [], 0
    while True:
        grown.append(rest.where(F.size("levels") <= level))
        rest = rest.where(F.size("levels") > level)
        if rest.groupBy("host", "template").agg(F.sum("n").alias("pages")).where(F.col("pages") >= min_pages).isEmpty():
            break
        rest = rest.withColumn("segment", F.get("levels", F.lit(level)))
        common = (rest.groupBy("host", "template", "segment").agg(F.sum("n").alias("pages"))
                  .where(F.col("pages") >= min_pages).select("host", "template", "segment", F.lit(True).alias("fixed")))
        rest = settled(rest.join(common, ["host", "template", "segment"], "left").withColumn(
            "template", F.concat("template", F.lit("/"), F.when(F.col("fixed"), F.col("segment")).otherwise("*"))).drop("segment", "fixed"))
        level += 1
    # No template has enough pages left for a common segment: all others are variable.
    grown.append(rest.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), F.size("levels") - level))))
    return reduce(DataFrame.unionByName, grown)


def _alike(cells: Column) -> Column:
    """Merge a host's cells (cell, blocked, pages), ordered by block rate, while they are alike.

    A cell joins the group before it unless a two-proportion test tells their
    rates apart. A host has at most 101 cells, one for each percent, however
    many branches it has. Returns groups with their `cells`.
    """
    group = "struct<cells:array<int>,blocked:double,pages:double>"

    def step(groups: Column, x: Column) -> Column:
        last = F.get(groups, F.size(groups) - 1)
        blocked, pages = last["blocked"] + x["blocked"], last["pages"] + x["pages"]
        spread = F.sqrt(blocked / pages * (1 - blocked / pages) * (1 / last["pages"] + 1 / x["pages"]))
        apart = F.abs(last["blocked"] / last["pages"] - x["blocked"] / x["pages"]) > SURE * spread
        own = F.struct(F.array(x["cell"]).alias("cells"), x["blocked"].alias("blocked"), x["pages"].alias("pages"))
        joined = F.struct(F.concat(last["cells"], F.array(x["cell"])).alias("cells"), blocked.alias("blocked"), pages.alias("pages"))
        return (F.when((F.size(groups) == 0) | apart, F.concat(groups, F.array(own)))
                .otherwise(F.concat(F.slice(groups, 1, F.size(groups) - 1), F.array(joined)))).cast(f"array<{group}>")

    return F.aggregate(cells, F.array().cast(f"array<{group}>"), step)


def template_verdicts(labelled: DataFrame, min_pages: int, prior: float, reject_at: float) -> DataFrame:
    """One row per host and path levels: template, purity and rejected."""
    tree = settled(_with_templates(settled(labelled.groupBy("host", "levels").agg(
        F.count(F.lit(1)).alias("n"), F.count("label").alias("n_labels"), F.sum(F.coalesce("label", F.lit(0))).alias("n_block"))), min_pages))

    def smooth(blocked: str, labels: str, toward: Column) -> Column:
        return (F.col(blocked) + prior * toward) / (F.col(labels) + prior)

    sums = [F.sum("n_block").alias("n_block"), F.sum("n_labels").alias("n_labels")]
    overall = tree.agg(F.coalesce(F.sum("n_block"), F.lit(0)).alias("all_block"), F.coalesce(F.sum("n_labels"), F.lit(0)).alias("all_labels"))
    branch = F.regexp_extract("template", "^/?[^/]*", 0)
    templates = settled(tree.groupBy("host", "template").agg(*sums).withColumn("branch", branch))
    elsewhere = (templates.groupBy("branch").agg(F.sum("n_block").alias("b"), F.sum("n_labels").alias("l"))
                 .crossJoin(F.broadcast(overall))  # one row
                 .select("branch", ((F.col("b") + prior * (F.col("all_block") + 1) / (F.col("all_labels") + 2))
                                    / (F.col("l") + prior)).alias("branch_rate")))
    branches = (templates.groupBy("host", "branch").agg(*sums).join(elsewhere, "branch")
                .withColumn("rate", smooth("n_block", "n_labels", F.col("branch_rate")))
                .withColumn("cell", F.round(F.col("rate") * 100).cast("int")))
    cells = branches.groupBy("host", "cell").agg(F.sum("n_block").alias("b"), F.sum("n_labels").alias("l"),
                                                 F.sum(F.col("rate") * (F.col("n_labels") + prior)).alias("blocked"), F.sum(F.col("n_labels") + prior).alias("pages"),
                                                 F.avg("rate").alias("toward"))
    merged = (cells.groupBy("host").agg(_alike(F.array_sort(F.collect_list(F.struct("cell", "blocked", "pages")))).alias("groups"))
              .select("host", F.posexplode("groups").alias("kind", "g")).select("host", "kind", F.explode("g.cells").alias("cell")))
    kinds = cells.join(merged, ["host", "cell"])
    kind_rates = (kinds.groupBy("host", "kind").agg(F.sum("b").alias("kb"), F.sum("l").alias("kl"), F.avg("toward").alias("kr"))
                  .withColumn("kind_rate", smooth("kb", "kl", F.col("kr"))))
    rates = settled(branches.join(kinds.select("host", "cell", "kind"), ["host", "cell"]).join(kind_rates, ["host", "kind"])
                    .select("host", "branch", "kind_rate"))
    judged = settled(templates.join(rates, ["host", "branch"])
                     .select("host", "template", smooth("n_block", "n_labels", F.col("kind_rate")).alias("purity")))
    return (tree.select("host", "template", "levels").join(judged, ["host", "template"])
            .withColumn("rejected", F.col("purity") >= reject_at))


def filter_urls(pages: DataFrame, rules: list[UrlRule], min_pages: int = 20, prior: float = 10.0,
                reject_at: float = 0.8) -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity of every page."""
    host, path = url_parts(F.col("url"))
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumns({"rule": _first_rule(rules, lambda r: r.text), "ruled": _first_rule(rules, lambda r: r.verdict)})
            .withColumn("levels", _levels(F.col("path")))
            .withColumn("label", F.when(F.col("ruled") == "block", 1).when(F.col("ruled") == "allow", 0)))
    verdicts = settled(template_verdicts(urls, min_pages, prior, reject_at))
    return urls.join(verdicts, ["host", "levels"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"), "template", "purity")
