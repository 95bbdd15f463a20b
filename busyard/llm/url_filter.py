"""Judge pages by their URL: explicit rules first, then a tree of path templates.

Below every host, paths form a tree.  A segment that takes many values in one
place is variable and becomes ``*``, so thousands of article pages share one
template.  Templates whose labelled share of bad pages is close to their
host's are merged into it; the others keep their own share, smoothed toward
the host's.  A template with a high share is rejected; how much to smooth and
what counts as high follow from the labels.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busyard.llm.tables import saved

#: Steps between 0 and 1 in which a threshold is sought.
_STEPS = 1000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    start = F.instr("url", "://")
    rest = F.when(start > 0, F.substring("url", start + 3, F.length("url"))).otherwise("")
    return pages.withColumns({
        "host": F.coalesce(F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _LOWER), F.lit("")),
        "path": F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit("")),
    })


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as ``(rule, verdict)``, or NULL.

    A rule ``(verdict, "host/path")`` fits its host and all subdomains where
    the URL's path starts with the rule's.
    """
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        best = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def path_templates(urls: DataFrame, max_values: int = 20) -> DataFrame:
    """Add ``template`` to rows with ``host`` and ``path``.

    Level by level, a segment is replaced by ``*`` where its place in the tree
    holds more than ``max_values`` different ones, down to the last segment of
    the longest path.  Equal paths are merged first, and a branch with at most
    ``max_values`` paths is finished at once, since no place in it can hold
    more; so deep levels only see crowded branches.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    paths = urls.select("host", "path").distinct().withColumns({"_segments": segments, "template": F.lit("")})
    tree, finished, level = saved(paths, "template-tree"), [], 0
    while True:
        segment = F.get("_segments", F.lit(level))
        finished.append(tree.where(segment.isNull()).select("host", "path", "template"))
        tree = tree.where(segment.isNotNull())
        if tree.isEmpty():
            break
        values = tree.groupBy("host", "template", segment.alias("_value")).agg(F.count("*").alias("_paths"))
        branches = values.groupBy("host", "template").agg(F.count("*").alias("_variety"), F.sum("_paths").alias("_paths"))
        few = F.col("_paths") <= max_values
        rest = F.array_join(F.slice("_segments", level + 1, F.size("_segments")), "/")
        name = F.when(few, rest).when(F.col("_variety") > max_values, "*").otherwise(segment)
        tree = saved(tree.join(branches, ["host", "template"]).select(
            "host", "path", F.when(~few, F.col("_segments")).alias("_segments"), F.concat("template", F.lit("/"), name).alias("template")
        ), "template-tree")
        level += 1
    return urls.join(reduce(DataFrame.unionByName, finished), ["host", "path"])


def _bad_share(n: Column, n_bad: Column, host_n: Column, host_bad: Column, overall: float, strength: float, similar: float) -> Column:
    """The share of bad pages below a template, from its labels and its host's."""
    host_share = (host_bad + strength * overall) / (host_n + strength)
    error = F.sqrt(host_share * (1 - host_share) / n)
    alike = (n == 0) | (F.abs(n_bad / F.nullif(n, F.lit(0)) - host_share) <= similar * error)
    return F.when(alike, host_share).otherwise((n_bad + strength * host_share) / (n + strength))


def smoothing(hosts: DataFrame) -> tuple[float, float]:
    """The share of bad labels, and how many labels that share is worth on a host.

    ``hosts`` has ``host_n`` labels and ``host_bad`` bad ones per host.  If
    hosts are mostly all good or all bad, one label says much about the next
    and the share counts little; if hosts are all alike, it counts much.  The
    spread is measured by an analysis of variance between and within hosts.
    """
    n, bad = F.col("host_n"), F.col("host_bad")
    k, total, total_bad, squares, within, between = hosts.where("host_n > 0").agg(
        F.count("*"), F.sum(n), F.sum(bad), F.sum(n.cast("double") * n), F.sum(bad * (n - bad) / n), F.sum(bad * (bad / n))
    ).first()
    overall = ((total_bad or 0) + 0.5) / ((total or 0) + 1)
    if k < 2 or total == k:
        return overall, 1.0
    among = (between - total_bad * total_bad / total) / (k - 1)
    inside = within / (total - k)
    typical = (total - squares / total) / (k - 1)
    strength = typical * inside / (among - inside) if among > inside else float(total)
    return overall, min(max(strength, 1 / k), float(total))


def block_threshold(held_out: DataFrame, overall: float, max_bad_share: float) -> float:
    """The share above which blocking serves the held-out labels best.

    ``held_out`` has a ``share`` with the ``good`` and ``bad`` pages that got
    it.  A blocked good page weighs as many passed bad ones as make up
    ``max_bad_share``.  Of equally good thresholds the middle one is taken.
    Hosts without labels have the ``overall`` share, so it is not blocked
    unless it exceeds ``max_bad_share`` itself.
    """
    cells = held_out.groupBy(F.ceil(F.col("share") * _STEPS).cast("int").alias("cell")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    pages = {row.cell: (row.good, row.bad) for row in cells.collect()}
    weight = max_bad_share / (1 - max_bad_share)
    cost, costs = weight * sum(good for good, _ in pages.values()), []
    for cell in range(_STEPS + 1):
        good, bad = pages.get(cell, (0, 0))
        cost += bad - weight * good
        costs.append(cost)
    allowed = range(min(ceil(min(overall, max_bad_share) * _STEPS), _STEPS), _STEPS + 1)
    least = min(costs[cell] for cell in allowed)
    best = [cell for cell in allowed if costs[cell] <= least + 1e-6 * (1 + abs(least))]
    return best[len(best) // 2] / _STEPS


def template_scores(templates: DataFrame, similar: float = 2.0, max_bad_share: float = 0.8) -> tuple[DataFrame, float]:
    """``(host, template, bad_share)`` and the share above which to block.

    ``templates`` has ``host``, ``template`` and ``bad``, which is 1, 0 or NULL
    for unlabelled rows.  A host's share is smoothed toward the share of all
    labels, a template's toward its host's, as much as the spread between hosts
    suggests.  A template within ``similar`` standard errors of its host is
    merged into it.  For the threshold, each labelled page is judged by the
    other labels only.
    """
    branches = templates.groupBy("host", "template").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("n_bad"))
    branches = saved(branches, "template-labels")
    hosts = branches.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("n_bad").alias("host_bad"))
    overall, strength = smoothing(hosts)
    counted = branches.join(hosts, "host")
    n, n_bad, host_n, host_bad = (F.col(c) for c in ("n", "n_bad", "host_n", "host_bad"))
    share = lambda *counts: _bad_share(*counts, overall, strength, similar)
    without_one = F.explode(F.array(
        F.struct(share(n - 1, n_bad, host_n - 1, host_bad).alias("share"), (n - n_bad).alias("good"), F.lit(0).cast("long").alias("bad")),
        F.struct(share(n - 1, n_bad - 1, host_n - 1, host_bad - 1).alias("share"), F.lit(0).cast("long").alias("good"), n_bad.alias("bad")),
    ))
    held_out = counted.where("n > 0").select(without_one.alias("_page")).select("_page.*").where("good + bad > 0")
    return counted.select("host", "template", share(n, n_bad, host_n, host_bad).alias("bad_share")), block_threshold(held_out, overall, max_bad_share)


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], bad: Column, *, max_bad_share: float = 0.8) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``template``, ``bad_share`` and ``verdict`` of every row.

    ``bad`` labels pages from ``host``, ``path`` and ``rule`` (a struct with
    ``verdict``, or NULL): 1 bad, 0 good, NULL unknown.  Blocking pays where
    more than ``max_bad_share`` of the pages are bad; the ``bad_share`` that
    stands for this is found on held-out labels.
    """
    judged = with_host_and_path(pages.select("page_id", "url")).withColumn("rule", matching_rule(rules)).drop("url")
    labelled = saved(path_templates(saved(judged.withColumn("bad", bad.cast("int")), "judged-urls")), "labelled-urls")
    scores, threshold = template_scores(labelled, max_bad_share=max_bad_share)
    verdict = F.when(F.col("bad_share") > threshold, "block").otherwise("allow")
    return labelled.join(scores, ["host", "template"]).select(
        "page_id", "host", "path", F.col("rule.rule").alias("rule"), "template", "bad_share",
        F.coalesce("rule.verdict", verdict).alias("verdict"),
    )
