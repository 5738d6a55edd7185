"""Extract the main text of web pages by comparing each page with others from the same site.

Pages from one host are merged into a site style tree, where each node groups the layout elements that
share a path. A node is important if its presentation (its children) or its content varies across pages;
both are measured by entropy. Low-importance subtrees are template boilerplate and are pruned from every page.
See Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining", 2003.

Entropy cannot distinguish an article from reader comments or rotating ads, and gives no signal for a
single-page host. Importance is therefore weighted by markup role and by the fraction of non-link text.
"""

from dataclasses import dataclass
from math import log
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spendcells.llm.corpus import valid_utf8_text
from spendcells.llm.dom import Role, hash_text, parse_page
from spendcells.llm.workers import ship_package
from spendcells.operators.joins import join_skewed
from spendcells.sources.scratch import Materializer, materialize, scratch

# Weight applied to an element's text, by markup role.
ROLE_WEIGHTS = {
    Role.FURNITURE: 0.0,
    Role.BESIDE_ARTICLE: 0.4,
    Role.UNMARKED: 1.0,
    Role.ARTICLE: 1.0,
}
# Importance below this value is treated as rounding error.
_EPSILON = 1e-9
_PARSED_PAGE_SCHEMA = """
    nodes array<struct<key: long, parent: int, role: int, style: long, link_size: long>>,
    runs array<struct<key: long, run: long, count: long, length: long>>,
    blocks array<struct<node: int, text: string>>,
    version long
"""


@dataclass(frozen=True)
class PruningConfig:
    """Settings for pruning the style tree.

    A subtree is pruned if its importance is below ``threshold`` times that of the page's main node.
    Content is weighted by ``attenuation`` raised to the node's style count, and presentation gets the
    remaining weight. If ``trust_markup`` is false, only entropy and link density are used.
    """

    threshold: float = 0.5
    attenuation: float = 0.9
    trust_markup: bool = True


def extract_main_text(
    pages_df: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Replace ``html`` in ``pages_df`` (``url``, ``html``) with ``text``: the retained blocks, joined by a blank line.

    Character references are decoded, and whitespace within a block, including ``<br>``, collapses to one
    space. Each page is parsed once, in full. Only hashes are shuffled to build the tree, and pages with
    the same layout share one keep mask, so large hosts do not cause skew.

    Null or empty HTML and boilerplate-only pages yield empty text. A page without a host is treated as
    its own site. Pages with the same article are deduplicated in the tree, but each gets an output row.
    Other columns pass through, except that an existing ``text`` is overwritten. Empty input gives empty output.
    """
    spark = pages_df.sparkSession
    ship_package(spark)
    schema = StructType.fromDDL(_PARSED_PAGE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def parse_udf(htmls: pa.Array, sites: pa.Array) -> pa.Array:
        return pa.array(
            [
                _parse_page_record(html.as_py(), site.as_py())
                for html, site in zip(htmls, sites)
            ],
            arrow_type,
        )

    @arrow_udf("array<boolean>")
    def keep_mask_udf(layouts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_keep_mask(nodes.as_py(), config) for nodes in layouts],
            pa.list_(pa.bool_()),
        )

    nested_df = pages_df.select(
        struct("*").dropFields("html").alias("row"),
        parse_udf(valid_utf8_text("html"), _site_key()).alias("page"),
    )
    layout_hash = xxhash64("page.nodes.key", "page.nodes.role").alias("layout")
    parsed_df = materialize(
        nested_df.select("row", "page.*", layout_hash), compression="zstd"
    )
    with scratch(spark) as store:
        layouts_df = parsed_df.select("layout", "nodes").dropDuplicates(["layout"])
        nodes_df = store(
            layouts_df.select("layout", posexplode("nodes")).select(
                "layout", "pos", "col.*"
            )
        )
        style_tree_df = store(_build_site_style_tree(parsed_df, store))
        node_stats_df = join_skewed(
            nodes_df.select("layout", "pos", "key", "parent", "role"),
            style_tree_df,
            "key",
        )
        sorted_nodes = sort_array(
            collect_list(struct("pos", "parent", "role", *style_tree_df.columns))
        )
        layout_trees_df = node_stats_df.groupBy("layout").agg(
            sorted_nodes.alias("nodes")
        )
        keep_masks_df = materialize(
            layout_trees_df.select("layout", keep_mask_udf("nodes").alias("kept"))
        )

    retained_blocks = F.filter("blocks", lambda block: col("kept")[block["node"]])
    output_row = col("row").withField(
        "text", array_join(retained_blocks["text"], "\n\n")
    )
    return (
        join_skewed(parsed_df, keep_masks_df, "layout")
        .select(output_row.alias("row"))
        .select("row.*")
    )


class _TextStats(NamedTuple):
    """Character counts: total (``size``), weighted by role and link density (``plain``), then by novelty (``varied``)."""

    size: float
    plain: float
    varied: float


def compute_keep_mask(nodes: list[dict], config: PruningConfig) -> list[bool]:
    """Return whether to keep each node's own text, given one layout's nodes with their statistics, parents first."""
    site_entropy = log(nodes[0]["pages"]) or 1.0
    roles = [node["role"] if config.trust_markup else Role.UNMARKED for node in nodes]
    own_stats = [
        _own_text_stats(node, role, site_entropy) for node, role in zip(nodes, roles)
    ]
    main_index = max(range(len(nodes)), key=lambda i: own_stats[i].varied)
    if not own_stats[main_index].varied:
        return [False] * len(nodes)
    min_importance = (
        config.threshold * own_stats[main_index].varied / own_stats[main_index].size
    )

    def blend_style_entropy(node: dict, stats: _TextStats) -> _TextStats:
        content_weight = config.attenuation ** node["styles"]
        blended = (
            content_weight * stats.varied
            + (1 - content_weight) * stats.plain * node["style_entropy"] / site_entropy
        )
        return stats._replace(varied=max(stats.varied, blended))

    def is_important(stats: _TextStats) -> bool:
        return stats.size > 0 and stats.varied >= min_importance * stats.size

    subtree_stats = own_stats.copy()
    keep_subtree = [True] * len(nodes)
    main_path = {main_index}
    for i in range(len(nodes) - 1, 0, -1):
        parent = nodes[i]["parent"]
        child_stats = blend_style_entropy(nodes[i], subtree_stats[i])
        subtree_stats[parent] = _TextStats(
            *map(add, subtree_stats[parent], child_stats)
        )
        keep_subtree[i] = i in main_path or is_important(child_stats)
        if i in main_path:
            main_path.add(parent)
    for i in range(1, len(nodes)):
        keep_subtree[i] &= keep_subtree[nodes[i]["parent"]]
    return [
        keep and is_important(blend_style_entropy(node, stats))
        for keep, node, stats in zip(keep_subtree, nodes, own_stats)
    ]


def _own_text_stats(node: dict, role: Role, site_entropy: float) -> _TextStats:
    """Compute statistics for a node's own text.

    Nodes marked up as articles get a small novelty floor, so they outrank boilerplate even if they never vary.
    """
    weight = ROLE_WEIGHTS[role]
    plain_size = node["size"] * weight * (1 - node["link_share"])
    novelty = max(
        1 - node["text_entropy"] / site_entropy - _EPSILON,
        _EPSILON * (role == Role.ARTICLE),
    )
    return _TextStats(node["size"] * (weight > 0), plain_size, plain_size * novelty)


def _build_site_style_tree(parsed_df: DataFrame, store: Materializer) -> DataFrame:
    """Compute each node's page count, style count, style entropy, mean text size, link density and text entropy.

    A text run's entropy is that of its distribution across pages: 0 if it appears on one page, and the log
    of the page count if it appears on all. ``text_entropy`` is the mean over the node's text, in nats.
    """
    versions_df = parsed_df.groupBy("layout", "version").agg(
        F.min(struct("nodes", "runs")).alias("page")
    )
    distinct_pages_df = store(versions_df.select("page.*"))

    count = col("count")
    entropy = F.log(F.sum(count)) - F.sum(count * F.log(count)) / F.sum(count)
    style_stats_df = (
        distinct_pages_df.select(inline("nodes"))
        .groupBy("key", "style")
        .agg(F.count("*").alias("count"), F.sum("link_size").alias("link_size"))
        .groupBy("key")
        .agg(
            F.sum(count).alias("pages"),
            F.count("*").alias("styles"),
            entropy.alias("style_entropy"),
            F.sum("link_size").alias("link_size"),
        )
    )
    content_stats_df = (
        distinct_pages_df.select(inline("runs"))
        .groupBy("key", "run")
        .agg(F.sum(count * col("length")).alias("size"), entropy.alias("entropy"))
        .groupBy("key")
        .agg(
            F.sum("size").alias("size"),
            (F.sum(col("size") * col("entropy")) / F.sum("size")).alias("entropy"),
        )
    )
    return style_stats_df.join(content_stats_df, "key", "left").select(
        "key",
        "pages",
        "styles",
        "style_entropy",
        zeroifnull(col("size") / col("pages")).alias("size"),
        zeroifnull(col("link_size") / col("size")).alias("link_share"),
        zeroifnull("entropy").alias("text_entropy"),
    )


def _site_key() -> Column:
    host = regexp_extract(
        lower(valid_utf8_text("url")),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)",
        1,
    )
    return when(host != "", host).otherwise(
        concat(lit("/"), xxhash64("html").cast("string"))
    )


def _parse_page_record(html: str, site: str) -> dict:
    elements, blocks = parse_page(html, site)
    # Hash only the highest-ranked role's text, so copies of an article share a version regardless of surrounding ads.
    max_role = max(element.role for element in elements)
    return {
        "version": hash_text(
            "\n".join(
                text for index, text in blocks if elements[index].role == max_role
            )
        ),
        "nodes": [
            (e.key, e.parent, int(e.role), hash_text(",".join(e.style)), e.link_size)
            for e in elements
        ],
        "runs": [
            (e.key, hash_text(run), count, len(run))
            for e in elements
            for run, count in e.runs.items()
        ],
        "blocks": blocks,
    }
