"""Extract the main text of web pages by pruning low-importance DOM branches.

A branch's importance comes from its host's style tree and is weighted by the page's markup,
since entropy alone is not enough: a host may have a single page, and reader comments vary
as much as articles do.
"""

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from caretally.cluster import write_scratch_table
from caretally.llm.corpus import page_columns
from caretally.llm.dom import Block, Node, Page
from caretally.llm.style_tree import hash_host, build_site_style_trees, with_importances
from caretally.llm.tasks import Columns, map_slices, to_python_strings

_BOILERPLATE_WEIGHT = 0.1
_ARTICLE_WEIGHT = 3.0
# A DOM path counts as main text if it scores at least this fraction of the top path's score.
_MAIN_SHARE = 0.25
_MIN_PROSE_CHARS = 80
# Headings that introduce a non-article section, such as comments or related posts.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses)( \(\d+\))?|related (articles|posts|stories)",
    re.IGNORECASE,
)


def extract_main_text(
    pages: DataFrame, trees: DataFrame | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id, url, text`` for every row, with main text blocks joined by blank lines.

    Branches with importance below ``threshold`` are removed. ``trees`` may be the stored result of
    ``build_site_style_trees`` for an earlier crawl; by default it is built from ``pages``. A page
    with no host, or the only page on its host, is scored on markup alone. Null HTML yields empty
    text. Duplicate rows count as additional pages, but a host does not lose text just because all
    of its pages are identical.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        cache, texts = {None: {}}, []
        sites = batch["site"].to_pylist()
        rare_nodes = batch["rare"].to_pylist()
        for row, (site, html) in enumerate(
            zip(sites, to_python_strings(batch["html"]))
        ):
            if site not in cache:
                paths = np.array(batch["paths"][row].as_py() or [], np.int64).view(
                    np.uint64
                )
                cache[site] = dict(
                    zip(paths.tolist(), batch["importances"][row].as_py() or [])
                )
            overrides = {
                node["path"] % 2**64: node["importance"]
                for node in rare_nodes[row] or []
            }
            blocks = select_main_blocks(
                Page(html),
                cache[site] | overrides if overrides else cache[site],
                threshold,
            )
            texts.append("\n\n".join([block.text for block in blocks]))
        return batch["page_id"], batch["url"], texts

    trees = (
        write_scratch_table(build_site_style_trees(pages)) if trees is None else trees
    )
    keyed_pages = pages.select(*page_columns()).withColumn("site", hash_host("url"))
    # Give pages without a host synthetic keys, so a shuffle does not send them all to one task.
    keyed_pages = keyed_pages.withColumn(
        "site", coalesce("site", xxhash64("page_id", "url", "html"))
    )
    joined = with_importances(keyed_pages, trees)
    return map_slices(
        joined, extract_batch, "page_id long, url string, text string", sized_by="html"
    )


def select_main_blocks(
    page: Page, path_importance: dict[int, float], threshold: float
) -> list[Block]:
    """Return the blocks left after pruning branches with weighted importance below ``threshold``.

    ``path_importance`` covers the paths in the host's template; other paths default to 1.
    """
    weights = _markup_weights(page)
    candidates = _exclude_branches(
        page, {node for node, weight in weights.items() if weight < threshold}
    )
    article_nodes = _find_article_nodes(page, candidates, path_importance)
    if article_nodes:
        candidates = [block for block in candidates if block.node in article_nodes]
    if not candidates:
        return []

    char_counts = Counter()
    for block in candidates:
        char_counts[block.node.path] += len(block.text)
    if article_nodes:
        # Within an article, only content far more repetitive than the body counts as template.
        threshold *= (
            path_importance.get(max(char_counts, key=char_counts.get), 1)
            / _ARTICLE_WEIGHT
        )
    scores = {path: n * path_importance.get(path, 1) for path, n in char_counts.items()}
    min_score = _MAIN_SHARE * max(scores.values())
    main_paths = {
        path
        for path, n in scores.items()
        if n >= min_score and path_importance.get(path, 1) >= threshold
    }

    # Template content dilutes its wrapper's importance, so always keep the ancestors of main text.
    protected = _with_ancestors(
        block.node for block in candidates if block.node.path in main_paths
    )
    importance = {
        node: path_importance.get(node.path, 1) * weights[node] for node in page.nodes
    }
    boilerplate = {
        node
        for node in page.nodes
        if importance[node] < threshold and node not in protected
    }
    return _exclude_branches(page, boilerplate, candidates)


def _markup_weights(page: Page) -> dict[Node, float]:
    """Return node weights that penalize boilerplate markup, and link lists by link density."""
    chars = Counter()
    link_chars = Counter()
    links = Counter()
    for block in page.blocks:
        chars[block.node] += len(block.text)
        link_chars[block.node] += block.linked_chars
        links[block.node] += block.links
    for node in reversed(page.nodes[1:]):
        for totals in (chars, link_chars, links):
            totals[node.parent] += totals[node]
    prose_nodes = _with_ancestors(
        block.node for block in page.blocks if _is_prose(block)
    )
    title_ancestors = _with_ancestors(node for node in page.nodes if node.tag == "h1")
    main_ancestors = _with_ancestors(node for node in page.nodes if node.tag == "main")
    boilerplate_sections = _find_boilerplate_sections(page) - title_ancestors
    root = page.nodes[0]

    weights, article_nodes = {}, set()
    for node in page.nodes:
        if node.markup.declares_content or node.parent in article_nodes:
            article_nodes.add(node)
        # Some sites put the whole page in a form, or name its wrapper after the sidebar.
        wraps_page = node in main_ancestors or (
            node in title_ancestors
            and node.tag in ("article", "div", "form", "section")
            and 2 * (chars[node] - link_chars[node]) > chars[root] - link_chars[root]
        )
        is_article_header = (
            node.tag in ("header", "div")
            and node in article_nodes
            and node in title_ancestors
        )
        if (node.markup.furniture or node in boilerplate_sections) and not (
            wraps_page or is_article_header
        ):
            weights[node] = _BOILERPLATE_WEIGHT
        elif links[node] > 1 and node not in prose_nodes:
            weights[node] = 1 - link_chars[node] / chars[node]
        else:
            weights[node] = 1.0
    return weights


def _find_boilerplate_sections(page: Page) -> set[Node]:
    """Return the elements whose first text is a heading such as "12 comments"."""
    first_blocks = {block.node.parent: block for block in reversed(page.blocks)}
    return {
        section
        for section, block in first_blocks.items()
        if block.node.tag in ("h2", "h3", "h4")
        and section.parent
        and section.child_labels[0] == block.node.markup.label
        and _BOILERPLATE_HEADING.fullmatch(block.text)
    }


def _is_prose(block: Block) -> bool:
    non_link_chars = len(block.text) - block.linked_chars
    if block.node.tag == "p":
        return non_link_chars > 3 * block.links
    is_label = block.node.tag in ("dt", "h2", "h3", "h4", "h5", "h6", "li")
    return non_link_chars >= _MIN_PROSE_CHARS or not (block.links or is_label)


def _find_article_nodes(
    page: Page, blocks: list[Block], path_importance: dict[int, float]
) -> set[Node]:
    """Return the elements that the markup declares as content, along with their descendants.

    Articles take precedence over an enclosing main element. To exclude teasers, an element must
    contain the page's title or at least ``_MAIN_SHARE`` of its importance-weighted text.
    """
    scores = Counter()
    for block in blocks:
        scores[block.node] += len(block.text) * max(
            path_importance.get(block.node.path, 1), 0.01
        )
    for node in reversed(page.nodes[1:]):
        scores[node.parent] += scores[node]
    title_ancestors = _with_ancestors(
        block.node for block in blocks if block.node.tag == "h1"
    )
    min_score = _MAIN_SHARE * scores[page.nodes[0]]
    content_roots = [
        node
        for node in page.nodes
        if node.markup.declares_content
        and (node in title_ancestors or scores[node] >= min_score > 0)
    ]
    article_nodes = {node for node in content_roots if node.tag == "article"} or set(
        content_roots
    )
    for node in page.nodes:
        if node.parent in article_nodes:
            article_nodes.add(node)
    return article_nodes


def _exclude_branches(
    page: Page, branches: set[Node], blocks: list[Block] | None = None
) -> list[Block]:
    """Return the blocks outside ``branches``. ``blocks`` defaults to all of the page's blocks."""
    for node in page.nodes:
        if node.parent in branches:
            branches.add(node)
    return [block for block in blocks or page.blocks if block.node not in branches]


def _with_ancestors(nodes: Iterable[Node]) -> set[Node]:
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited
