"""Site style trees (Yi, Liu and Li, 2003): how much each DOM node varies across a host's pages.

A host's pages are merged by element path. A node's content importance decreases with the entropy of
its text runs across pages: text repeated on all of them belongs to the site template. Its
presentation importance is the entropy of its child layouts. Both are computed from sums that Spark
partially aggregates before the shuffle, so a large host does not cause task skew.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from caretally.cluster import write_scratch_table
from caretally.llm.corpus import page_columns, text_digest
from caretally.llm.dom import Page
from caretally.llm.tasks import Columns, map_slices, to_python_strings
from caretally.operators.joins import LookupTable

# Nodes on at least this fraction of a host's pages are joined to all its pages, as one row with at
# most 50 times the nodes of its average page. Rarer nodes are joined only to pages containing them.
_COMMON_SHARE = 0.02

_ROOT = 0
_NODES_SCHEMA = "array<struct<path: long, importance: double>>"
# Entropy is smoothed as if the host had this many extra pages, so a chance match between two pages
# is weak evidence. Text on _FULL_CONFIDENCE_PAGES pages counts as template regardless of host size.
_PRIOR_PAGES = 3
_FULL_CONFIDENCE_PAGES = 20
# Decay factor for the weight that each additional layout shifts from content to presentation.
_ATTENUATION = 0.9
_HOST = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


def hash_host(url_col: str) -> Column:
    """Hash the host of a URL, ignoring case and port. Return null if the URL has no host."""
    host = lower(regexp_extract(url_col, _HOST, 1))
    return when(host != "", xxhash64(host))


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Return ``site, pages, paths, importances`` for each host with more than one page.

    The arrays give each template node's importance from 0 to 1, normalized so that the node with
    the most page-specific text scores 1. A host's common nodes are stored in the same row as its
    root. Every other repeated node gets its own row unless its importance is 1, the default for
    unlisted nodes. ``pages`` is the number of pages a row applies to. Pages without a host are
    dropped, and null HTML is treated as empty.
    """
    site_pages = pages.select(*page_columns()).select(
        hash_host("url").alias("site"), "html"
    )
    schema = "site long, path long, parent long, feature long, chars long"
    observations = map_slices(
        site_pages.filter(isnotnull("site")),
        _extract_observations,
        schema,
        sized_by="html",
    )
    features = observations.groupBy(*observations.columns).agg(count("*").alias("seen"))

    frequency = col("seen")
    is_layout = col("chars") == 0
    nodes = features.groupBy("site", "path", "parent").agg(
        F.sum(when(is_layout, frequency)).alias("node_pages"),
        count_if(is_layout).alias("layouts"),
        F.sum(when(is_layout, frequency * log(frequency))).alias("layout_mass"),
        F.sum(frequency * col("chars")).alias("chars"),
        F.sum(
            frequency
            * col("chars")
            * log(least(frequency, lit(_FULL_CONFIDENCE_PAGES)))
        ).alias("text_mass"),
    )
    page_count = col("node_pages")
    max_entropy = log(least(page_count + _PRIOR_PAGES, lit(_FULL_CONFIDENCE_PAGES)))
    text_entropy = coalesce(try_divide("text_mass", "chars"), lit(0)) / max_entropy
    layout_entropy = 1 - col("layout_mass") / (page_count * log(page_count))
    node_scores = nodes.filter(page_count > 1).select(
        "site",
        "path",
        "parent",
        "node_pages",
        "chars",
        (1 - text_entropy).alias("content"),
        (layout_entropy * (1 - F.pow(_ATTENUATION, col("layouts") - 1))).alias(
            "presentation"
        ),
    )
    importances = _composite_importances(write_scratch_table(node_scores))

    is_common = page_count >= _COMMON_SHARE * col("pages")
    grouped_nodes = (
        importances.filter(is_common | (col("importance") != 1))
        .groupBy("site", when(~is_common, col("path")))
        .agg(
            F.max(page_count).alias("pages"),
            sort_array(collect_list(struct("path", "importance"))).alias("nodes"),
        )
    )
    trees = grouped_nodes.select("site", "pages", "nodes.path", "nodes.importance")
    return trees.toDF("site", "pages", "paths", "importances")


def with_importances(pages: DataFrame, trees: DataFrame) -> DataFrame:
    """Join node importances from :func:`build_site_style_trees` onto pages with a ``site`` column.

    ``paths`` and ``importances`` hold the host's common nodes, and ``rare`` holds the ``path`` and
    ``importance`` of the page's other nodes. Only pages from hosts with rare nodes are parsed.
    """
    is_common = array_contains("paths", _ROOT)
    common_nodes = trees.filter(is_common)
    joined = LookupTable(common_nodes, ["site"], row_count="pages", stored=True).join(
        pages
    )
    node = struct(
        col("paths")[0].alias("path"), col("importances")[0].alias("importance")
    )
    rare_nodes = trees.filter(~is_common).select("site", "pages", inline(array(node)))
    if rare_nodes.isEmpty():
        return joined.withColumn("rare", lit(None).cast(_NODES_SCHEMA))

    digest = text_digest("html").alias("digest")
    host_lookup = LookupTable(
        common_nodes.join(rare_nodes.select("site").distinct(), "site"),
        ["site"],
        row_count="pages",
    )
    pages_to_parse = host_lookup.join(pages, "inner").select(
        "site", digest, "html", "paths"
    )
    rare_paths = map_slices(
        pages_to_parse,
        _extract_rare_paths,
        "site long, digest binary, path long",
        "html",
    )
    matched_nodes = LookupTable(
        rare_nodes, ["site", "path"], row_count="pages", stored=True
    ).join(rare_paths, "inner")
    nodes = collect_set(struct("path", "importance"))
    nodes_by_page = matched_nodes.groupBy("site", "digest").agg(
        nodes.alias("rare"), (count("*") / size(nodes)).cast("long").alias("copies")
    )
    page_lookup = LookupTable(
        write_scratch_table(nodes_by_page),
        ["site", "digest"],
        row_count="copies",
        stored=True,
    )
    return page_lookup.join(joined.select("*", digest)).drop("digest", "copies")


def _extract_rare_paths(batch: pa.RecordBatch) -> Columns:
    """Return each page's distinct paths, excluding its host's common paths."""
    common_paths_by_site = {}
    row_indices = []
    paths = []
    for row_index, (site, html) in enumerate(
        zip(batch["site"].to_pylist(), to_python_strings(batch["html"]))
    ):
        if site not in common_paths_by_site:
            common_paths_by_site[site] = set(
                batch["paths"][row_index].values.to_numpy().view(np.uint64).tolist()
            )
        rare_paths = {node.path for node in Page(html).nodes} - common_paths_by_site[
            site
        ]
        row_indices.extend([row_index] * len(rare_paths))
        paths.extend(rare_paths)
    keys = batch.select(["site", "digest"]).take(pa.array(row_indices, pa.int64()))
    return *keys.columns, np.array(paths, np.uint64).view(np.int64)


def _extract_observations(batch: pa.RecordBatch) -> Columns:
    """Return each node's layout (with ``chars`` set to 0) and text runs, deduplicated per page."""
    rows, counts = [], []
    for html in to_python_strings(batch["html"]):
        page = Page(html)
        layouts = {
            node.path: (node, "|".join(node.child_labels), 0) for node in page.nodes
        }
        runs = [
            (block.node, run.strip()) for block in page.blocks for run in block.runs
        ]
        observations = {
            (
                node.path,
                (node.parent or node).path,
                xxhash.xxh3_64_intdigest(text.encode()),
                chars,
            )
            for node, text, chars in [
                *layouts.values(),
                *[(n, t, len(t)) for n, t in runs if t],
            ]
        }
        rows.extend(observations)
        counts.append(len(observations))
    return (
        np.repeat(batch["site"].to_numpy(), counts),
        *np.array(rows, np.uint64).view(np.int64).T,
    )


def _composite_importances(nodes: DataFrame) -> DataFrame:
    """Average importance over each subtree, weighted by text length, and boost varied layouts."""
    chars, content = col("chars"), col("content")
    site_stats = nodes.groupBy("site").agg(
        F.max("node_pages").alias("pages"),
        count("*").alias("nodes"),
        F.max(struct(chars * content, chars, content))["content"].alias("main"),
    )
    normalized_content = when(
        col("main") > 1e-9, least(content / col("main"), lit(1))
    ).otherwise(1)
    # Noise is the amount of unimportant text. It is down-weighted for nodes whose layout varies.
    noise_weight = 1 - col("presentation")
    nodes_with_stats = LookupTable(site_stats, ["site"], row_count="nodes").join(
        nodes, "inner"
    )
    subtree_sums = nodes_with_stats.select(
        "site",
        "path",
        "pages",
        "node_pages",
        noise_weight.alias("kept"),
        when(col("path") != _ROOT, col("parent")).alias("above"),
        noise_weight.alias("passed"),
        chars.alias("text"),
        ((1 - normalized_content) * chars).alias("noise"),
    )
    subtree_sums = write_scratch_table(subtree_sums)
    while not subtree_sums.filter(isnotnull("above")).isEmpty():
        subtree_sums = write_scratch_table(_double_depth(subtree_sums))
    importance = 1 - col("kept") * zeroifnull(try_divide("noise", "text"))
    return subtree_sums.withColumn("importance", F.round(importance, 6))


def _double_depth(subtree_sums: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, doubling the depth that ``text`` and ``noise`` cover.

    Doubling keeps the number of passes low for deep trees. ``above`` is the nearest ancestor whose
    sums do not yet include the node, and ``passed`` is the fraction of the node's noise that
    propagates to it.
    """
    pending = subtree_sums.filter(isnotnull("above"))
    ancestor_links = pending.select("site", "path", "above", "passed").toDF(
        "site", "above", "next", "share"
    )
    updated_links = pending.join(ancestor_links, ["site", "above"]).select(
        "site",
        "path",
        col("next").alias("above"),
        (col("passed") * col("share")).alias("passed"),
    )
    noise = (col("noise") * col("passed")).alias("noise")
    propagated_sums = pending.select("site", col("above").alias("path"), "text", noise)
    combined = subtree_sums.drop("above", "passed")
    for updates in (updated_links, propagated_sums):
        combined = combined.unionByName(updates, allowMissingColumns=True)
    return combined.groupBy("site", "path").agg(
        *[
            F.max(name).alias(name)
            for name in ("pages", "node_pages", "kept", "above", "passed")
        ],
        *[F.sum(name).alias(name) for name in ("text", "noise")],
    )
