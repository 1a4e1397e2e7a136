"""Main-text extraction with a site style tree (Yi, Liu and Li, KDD 2003).

A host's pages are merged into one tree by element path. Nodes whose layout and text repeat across
pages have low entropy, so they are treated as boilerplate and removed from each page. The tree is
a table with one row per node, built by aggregation and joined back on the node key, so no task
has to hold all of a host's pages or its whole tree.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ringledger.llm.batching import rows_of
from ringledger.llm.columns import content_hash, null_to_empty
from ringledger.llm.html_outline import Outline, parse_outline, stable_hash
from ringledger.operators.partitioning import compact_partitions, join_lookup
from ringledger.storage.workspace import materialize_lookup, scratch

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
_NUMBER_PATTERN = re.compile("[0-9]+")
_INT64_LIST = pa.list_(pa.int64())
_PAGE_FEATURES_SCHEMA = pa.schema(
    {"page": pa.binary()}
    | dict.fromkeys(("nodes", "styles", "owners", "texts", "chars"), _INT64_LIST)
)
# Defaults for a node that appears on only one page, so there is no evidence of repetition.
_UNSHARED_NODE_STATS = {"presentation": 1.0, "styles": 1, "content": 1.0}


@dataclass(frozen=True)
class StyleSettings:
    """Settings for scoring node importance (0 to 1) and pruning boilerplate.

    Branches scoring below ``threshold`` are removed. ``attenuation`` weights a node's content
    against its layout variation. Text found on at least ``sure_pages`` pages counts fully as
    boilerplate, even if it alternates with other text on a large host. Text on fewer pages counts
    only partly, even if it appears on every page of the host.

    Entropy cannot detect ads or reader comments, which vary like articles, or boilerplate on a
    single-page host. Importance is therefore multiplied by ``role_weights``, in this order: markup
    with no role, markup tagged as content, and tagged boilerplate such as ``nav`` or ``class="ad"``.
    """

    threshold: float = 0.5
    attenuation: float = 0.9
    sure_pages: int = 8
    role_weights: tuple[float, float, float] = (1.0, 5.0, 0.25)


def extract_main_text(
    pages: DataFrame, settings: StyleSettings = StyleSettings()
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each input row.

    Text blocks are joined with a blank line, in page order. Null HTML or a boilerplate-only page
    yields ''. Pages with the same outline and text count once in their host's tree. A page whose
    URL is null or has no host is scored on its own. Null and duplicate ids pass through. There is
    no limit on page length or depth. Other columns are ignored, and empty input yields no rows.
    """
    host = F.lower(F.regexp_extract(null_to_empty("url"), _HOST_PATTERN, 1))
    html = null_to_empty("html")
    page_key = content_hash(F.concat(host, F.lit("/"), html))
    keyed_pages = pages.select("page_id", "url", "html").withColumns(
        {"page": page_key, "host": host, "html": html}
    )
    with scratch(pages.sparkSession, "site-style") as materialize:
        with_host = keyed_pages.where("host <> ''").select("page", "host", "html")
        features = materialize(
            with_host.mapInArrow(
                _extract_page_features, from_arrow_schema(_PAGE_FEATURES_SCHEMA)
            )
        )
        tree = materialize(
            compact_partitions(
                _build_style_tree(features.drop("page").distinct(), settings.sure_pages)
            )
        )
        page_nodes = (
            features.select("page", "nodes")
            .distinct()
            .withColumn("node", F.explode("nodes"))
        )
        nodes_by_page = join_lookup(page_nodes, tree, ["node"], "inner").groupBy("page")
        scores = nodes_by_page.agg(
            F.collect_list(F.struct(*tree.columns)).alias("scores")
        )
        scores = materialize_lookup(compact_partitions(scores))

    # Shuffle only the compressed outline, which is a fraction of the size of the raw HTML.
    @F.arrow_udf("binary")
    def build_compressed_outline(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        parsed = (
            parse_outline(html.as_py(), host.as_py())
            for html, host in zip(htmls, hosts)
        )
        return pa.array(
            [
                compress(json.dumps(outline, ensure_ascii=False).encode())
                for outline in parsed
            ]
        )

    @F.arrow_udf("string")
    def extract_text(outlines: pa.Array, scores: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        parsed = (
            Outline(*json.loads(decompress(compressed.as_py())))
            for compressed in outlines
        )
        texts = (
            _prune_boilerplate(outline, stats.as_py() or [], settings)
            for outline, stats in zip(parsed, scores)
        )
        return pa.array(texts, pa.string(), size=len(outlines))

    outlines = keyed_pages.withColumn(
        "outline", build_compressed_outline("html", "host")
    )
    scored = join_lookup(outlines, scores.hint("shuffle_hash"), ["page"])
    texts = scored.select(
        "page_id", "url", extract_text("outline", "scores").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _extract_page_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield hashes of each page's nodes, styles and distinct text blocks (numbers normalized)."""
    for batch in batches:
        rows = []
        for page_key, host, html in rows_of([batch]):
            outline = parse_outline(html, host)
            blocks = dict.fromkeys(
                (node, _NUMBER_PATTERN.sub("0", text)) for node, text in outline.blocks
            )
            owner_keys = [outline.keys[node] for node, _ in blocks]
            text_hashes = [stable_hash(text) for _, text in blocks]
            char_counts = [len(text) for _, text in blocks]
            rows.append(
                (
                    page_key,
                    outline.keys,
                    outline.styles,
                    owner_keys,
                    text_hashes,
                    char_counts,
                )
            )
        yield pa.record_batch(list(map(list, zip(*rows))), _PAGE_FEATURES_SCHEMA)


def _build_style_tree(features: DataFrame, saturation_pages: int) -> DataFrame:
    """Compute ``presentation`` and ``content`` importance for nodes shared by multiple pages.

    ``presentation`` is the entropy of the node's styles, with its page count as the log base.
    ``content`` is one minus the mean entropy of its texts across pages, with ``saturation_pages``
    as the log base.
    """
    styles = features.selectExpr("inline(arrays_zip(nodes, styles)) AS (node, style)")
    layout_stats = (
        styles.groupBy("node", "style")
        .count()
        .groupBy("node")
        .agg(
            F.sum("count").alias("pages"),
            F.count("*").alias("styles"),
            F.expr("sum(count * ln(count)) / sum(count) AS sameness"),
        )
        .where("pages > 1")
    )
    texts = features.selectExpr(
        "inline(arrays_zip(owners, texts, chars)) AS (node, text, chars)"
    )
    text_entropy = (
        texts.groupBy("node", "text", "chars")
        .count()
        .withColumn("entropy", F.expr(f"least(log({saturation_pages}, count), 1)"))
        .groupBy("node")
        .agg(F.expr("sum(chars * count * entropy) / sum(chars * count) AS spread"))
    )
    return layout_stats.join(text_entropy, "node", "left").selectExpr(
        "node",
        "round(1 - sameness / ln(pages), 6) AS presentation",
        "styles",
        "round(1 - coalesce(spread, 0), 6) AS content",
    )


def _prune_boilerplate(
    outline: Outline, scores: list[dict], settings: StyleSettings
) -> str:
    """Return the page text with low-importance branches removed.

    The node with the most important text is kept even if its branch is mostly boilerplate.
    """
    scores_by_node = {score["node"]: score for score in scores}
    stats = [scores_by_node.get(key, _UNSHARED_NODE_STATS) for key in outline.keys]
    weights = [settings.role_weights[role] for role in outline.roles]
    text_scores = [
        min(weight * stat["content"], 1) for weight, stat in zip(weights, stats)
    ]
    char_counts = [0] * len(stats)
    for node, text in outline.blocks:
        char_counts[node] += len(text)

    eligible = {
        node for node, _ in outline.blocks if weights[node] >= settings.threshold
    }
    main_node = max(
        sorted(eligible),
        key=lambda n: (text_scores[n] * char_counts[n], char_counts[n]),
        default=None,
    )
    unpruned, node = {0}, main_node
    while node:
        unpruned.add(node)
        node = outline.parents[node]
    for node, importance in enumerate(
        _compute_branch_importance(outline, stats, text_scores, char_counts, settings)
    ):
        if importance >= settings.threshold and outline.parents[node] in unpruned:
            unpruned.add(node)
    content_nodes = {
        node for node in unpruned if text_scores[node] >= settings.threshold
    } | {main_node}
    return "\n\n".join(text for node, text in outline.blocks if node in content_nodes)


def _compute_branch_importance(
    outline: Outline,
    stats: list[dict],
    text_scores: list[float],
    char_counts: list[int],
    settings: StyleSettings,
) -> list[float]:
    """Score each branch bottom-up, blending mean text importance with presentation importance.

    The more styles a node has, the more weight its presentation gets. Presentation is ignored for
    leaves and for nodes that only wrap a single child.
    """
    subtree_chars = list(char_counts)
    weighted_sums = [
        importance * size for importance, size in zip(text_scores, char_counts)
    ]
    part_counts = [int(size > 0) for size in char_counts]
    branch_scores = [0.0] * len(stats)
    for node in reversed(range(1, len(stats))):
        if subtree_chars[node]:
            alpha = (
                settings.attenuation ** stats[node]["styles"]
                if part_counts[node] > 1
                else 1
            )
            role_weight = min(settings.role_weights[outline.roles[node]], 1)
            layout_score = role_weight * stats[node]["presentation"]
            branch_scores[node] = (
                alpha * weighted_sums[node] / subtree_chars[node]
                + (1 - alpha) * layout_score
            )
            parent = outline.parents[node]
            subtree_chars[parent] += subtree_chars[node]
            weighted_sums[parent] += branch_scores[node] * subtree_chars[node]
            part_counts[parent] += 1
    return branch_scores
