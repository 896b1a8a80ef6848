"""URL filtering by rules and by a tree of path templates.

The paths of each host form a tree. Segments that vary become wildcards,
which leaves a few templates per host. From the host downwards, a node whose
share of bad labelled pages is statistically the same as that of its parent is
merged into it, over all levels; one that stands out is judged by its own share,
smoothed towards its parent's.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablier.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A segment stays literal if it stands on this share of its host's paths at its depth,
LITERAL_SHARE = 0.02

# or if its share of bad pages, over this many labelled ones, differs from the usual one on its host at that depth
# or from that of its siblings under the same parent.
LITERAL_LABELS = 5

# Labelled pages that a parent's share of bad pages counts for in a node.
PRIOR_PAGES = 10

# Standard errors within which two nodes count as alike.
ALIKE = 2.0

# Smoothed share of bad pages from which a node is blocked.
MOST_BAD = 0.5


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs of a host and its subdomains whose path begins with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        """Host and path as one text."""
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty for null or without ``://``."""
    part = lambda n: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", n)
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _nodes(parts: Column) -> Column:
    """A number for each node on the way down a path, made from its segment and the node above."""
    below = lambda seen, part: F.concat(seen, F.array(F.xxhash64(F.element_at(seen, -1), part)))
    return F.slice(F.aggregate(parts, F.array(F.lit(0).cast("bigint")), below), 2, F.size(parts))


def _apart(segments: DataFrame, group: Sequence[str]) -> DataFrame:
    """Segments whose share of bad pages differs from that of their ``group``: the group's columns and ``segment``."""
    each = segments.groupBy(*group, "segment").agg(F.sum("labels").alias("labels"), F.sum("bad").alias("bad"))
    whole = each.groupBy(*group).agg(((F.sum("bad") + 1) / (F.sum("labels") + 2)).alias("usual"))
    error = F.sqrt(F.col("usual") * (1 - F.col("usual")) * F.col("labels"))
    differs = F.abs(F.col("bad") - F.col("usual") * F.col("labels")) > ALIKE * error
    return each.where(F.col("labels") >= LITERAL_LABELS).join(whole, list(group)).where(differs).select(*group, "segment")


def templates(pages: DataFrame) -> DataFrame:
    """Generalise the distinct ``host, path`` of pages: ``host, path, template``.

    Segments with a digit become ``*``, and so do those rare on their host at
    their depth unless ``bad``, null where unlabelled, sets them apart there
    or among their siblings.
    """
    paths = pages.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.count("bad").alias("labels"), F.coalesce(F.sum(F.col("bad").cast("bigint")), F.lit(0)).alias("bad")
    )
    parts = F.transform(F.split("path", "/"), lambda part: F.when(part.rlike("[0-9]"), "*").otherwise(part))
    steps = F.arrays_zip(parts.alias("segment"), F.concat(F.array(F.lit(0).cast("bigint")), F.slice(_nodes(parts), 1, F.size(parts) - 1)).alias("parent"))
    segments = paths.select("host", "path", "n", "labels", "bad", F.posexplode(steps).alias("depth", "step")).select("*", "step.segment", "step.parent").drop("step")
    common = segments.groupBy("host", "depth", "segment").agg(F.sum("n").alias("of_segment"))
    depths = common.groupBy("host", "depth").agg(F.sum("of_segment").alias("of_depth"))
    many = common.join(depths, ["host", "depth"]).where(F.col("of_segment") >= LITERAL_SHARE * F.col("of_depth")).select("host", "depth", "segment")
    on_host = many.unionByName(_apart(segments, ["host", "depth"])).distinct().withColumn("usual", F.lit(True))
    in_parent = _apart(segments.where("labels > 0"), ["host", "parent"]).withColumn("own", F.lit(True))
    known = segments.join(on_host, ["host", "depth", "segment"], "left").join(in_parent, ["host", "parent", "segment"], "left")
    kept = F.when(F.coalesce("usual", "own", F.lit(False)), F.col("segment")).otherwise("*")
    ordered = known.groupBy("host", "path").agg(F.sort_array(F.collect_list(F.struct("depth", kept.alias("kept")))).alias("parts"))
    return ordered.select("host", "path", F.array_join("parts.kept", "/").alias("template"))


def template_purity(placed: DataFrame) -> DataFrame:
    """Smoothed share of bad pages of every template: ``host, template, merged, bad_share``.

    ``placed`` has the template of each page and ``bad``, null where unlabelled.
    ``merged`` is the node that decides: the template itself, or the part of it
    above the nodes that are like their parents, followed by ``/*``.
    """
    sums = (F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("double")), F.lit(0.0)).alias("bad"))
    leaves = placed.groupBy("host", "template").agg(*sums)
    everything = leaves.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("prior"))
    steps = leaves.select("host", "template", "n", "bad", F.posexplode(_nodes(F.split("template", "/"))).alias("depth", "node"))
    nodes = steps.groupBy("host", "node").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    ways = steps.select("host", "template", "depth", "node").join(nodes, ["host", "node"]).groupBy("host", "template").agg(
        F.sort_array(F.collect_list(F.struct("depth", "n", "bad"))).alias("way")
    )

    def down(above: Column, node: Column) -> Column:
        share, n = above["share"], node["n"]
        differs = F.abs(node["bad"] - share * n) > ALIKE * F.sqrt(share * (1 - share) * n)
        own = F.struct(((node["bad"] + PRIOR_PAGES * share) / (n + PRIOR_PAGES)).alias("share"), node["depth"].alias("depth"))
        return F.when((node["depth"] == 0) | differs, own).otherwise(above)

    judged = ways.join(F.broadcast(everything)).withColumn(  # one row
        "last", F.aggregate("way", F.struct(F.col("prior").alias("share"), F.lit(0).alias("depth")), down)
    )
    parts, kept = F.split("template", "/"), F.col("last.depth") + 1
    merged = F.when(kept == F.size(parts), F.col("template")).otherwise(F.concat(F.array_join(F.slice(parts, 1, kept), "/"), F.lit("/*")))
    return judged.select("host", "template", merged.alias("merged"), F.col("last.share").alias("bad_share"))


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = (), id_col: str = "page_id", url_col: str = "url", most_bad: float = MOST_BAD
) -> DataFrame:
    """Verdict on every page's URL: ``id_col, host, path, rule, verdict, template, bad_share``.

    ``labelled`` has ``url`` and ``bad`` (boolean) of judged pages, which need
    not be among ``pages``; rows with a null in either are ignored. A fitting rule decides; else the page's
    node does, ``block`` if its smoothed share of bad pages is ``most_bad``
    or more. Without labels that share is one half at most by the prior, so
    pass labels. Null URLs and such without ``://`` form the tree of the
    empty host. Repeated rows and null ids give one row each.
    """
    host, path = host_and_path(F.col(url_col))
    rows = stored(pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")), "page-urls")
    host, path = host_and_path(F.col("url"))
    known = labelled.where("url IS NOT NULL AND bad IS NOT NULL").select(host.alias("host"), path.alias("path"), "bad")
    seen = rows.select("host", "path", F.lit(None).cast("boolean").alias("bad")).unionByName(known)
    tree = stored(templates(seen), "path-templates")
    purity = template_purity(seen.join(tree, ["host", "path"]))
    judged = tree.join(purity, ["host", "template"]).select("host", "path", F.col("merged").alias("template"), "bad_share")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_tree = F.when(F.col("bad_share") >= most_bad, "block").otherwise("allow")
    return rows.join(judged, ["host", "path"]).withColumn("found", rule).select(
        F.col("id").alias(id_col), "host", "path", F.col("found.name").alias("rule"), F.coalesce("found.verdict", by_tree).alias("verdict"), "template", "bad_share"
    )
