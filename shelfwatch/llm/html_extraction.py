"""Extract the main text of web pages with a decision tree over flat text blocks.

As in Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010), a block is
classified by its word count and link density and those of its neighbours. The tree also uses
features of the enclosing markup, which are needed to distinguish short paragraphs from short
adverts. It is trained with MLlib and applied as a column expression, so inference needs no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfwatch.llm.batches import (
    byte_strings,
    unique_column_name,
    utf8_bytes,
    with_arrow_columns,
)
from shelfwatch.llm.html_blocks import FEATURES, extract_blocks
from shelfwatch.storage import filesystem
from shelfwatch.storage.scratch import new_scratch_path, stage

BLOCK_SEPARATOR = "\n\n"

_BLOCKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), **dict.fromkeys(FEATURES, pa.float64())})
)


class SplitNode(NamedTuple):
    """A decision tree split. Values <= ``threshold`` go ``below``; a True leaf keeps the block."""

    feature: str
    threshold: float
    below: SplitNode | bool
    above: SplitNode | bool


def with_blocks(pages: DataFrame, output_col: str = "blocks") -> DataFrame:
    """Add an array column of text blocks and their features, parsed from the full ``html``."""
    return with_arrow_columns(
        pages, utf8_bytes("html"), _extract_blocks_batch, **{output_col: _BLOCKS_TYPE}
    )


def train_block_tree(
    labelled_pages: DataFrame, max_depth: int = 7, min_leaf_size: int = 20
) -> SplitNode | bool:
    """Train a decision tree on pages with ``html`` and the expected ``main_text``.

    A block is labelled as content if it matches a block of the main text. Pages with null
    ``main_text`` are skipped. If there are no training blocks, the tree keeps every block.
    """
    parsed_pages = with_blocks(
        labelled_pages.select("html", "main_text").filter("main_text IS NOT NULL")
    )
    expected_blocks = F.split("main_text", BLOCK_SEPARATOR)
    training_df = parsed_pages.select(
        expected_blocks.alias("wanted"), F.inline("blocks")
    ).select(
        F.array_contains("wanted", F.col("text")).cast("double").alias("label"),
        F.array(*FEATURES).alias("features"),
    )
    training_df = stage(training_df, "labelled-blocks")
    if training_df.isEmpty():
        return True
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_size,
        minInfoGain=1e-3,
        maxBins=256,
        seed=0,
    )
    model = classifier.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    # MLlib only exposes nodes through the saved model. There are fewer than 2 ** (max_depth + 1).
    spark = labelled_pages.sparkSession
    path = new_scratch_path(spark, "block-tree")
    model.save(path)
    nodes = spark.read.parquet(filesystem.join(path, "data")).collect()
    return _build_subtree({node.id: node for node in nodes}, 0)


def extract_main_text(pages: DataFrame, tree: SplitNode | bool) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``.

    Blocks classified as content are joined in document order, separated by blank lines. The text is
    empty if there are none, for example when ``html`` is null. Malformed and truncated markup is
    parsed on a best-effort basis, with no length limit. All rows are preserved, including
    duplicates, and existing ``text`` and ``n_chars`` columns are overwritten.
    """
    blocks_col = unique_column_name(pages, "blocks")
    content_blocks = F.filter(blocks_col, lambda block: _tree_to_predicate(tree, block))
    return (
        with_blocks(pages, blocks_col)
        .withColumn("text", F.array_join(content_blocks["text"], BLOCK_SEPARATOR))
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop(blocks_col)
    )


def _extract_blocks_batch(pages: pa.Array) -> list[list]:
    return [
        [extract_blocks(html.decode(errors="replace")) for html in byte_strings(pages)]
    ]


def _build_subtree(nodes: dict[int, Row], node_id: int) -> SplitNode | bool:
    node = nodes[node_id]
    if node.leftChild < 0:
        return bool(node.prediction)
    [threshold] = node.split.leftCategoriesOrThreshold
    left = _build_subtree(nodes, node.leftChild)
    right = _build_subtree(nodes, node.rightChild)
    return SplitNode(FEATURES[node.split.featureIndex], threshold, left, right)


def _tree_to_predicate(tree: SplitNode | bool, block: Column) -> Column:
    if not isinstance(tree, SplitNode):
        return F.lit(tree)
    left_branch = F.when(
        block[tree.feature] <= tree.threshold, _tree_to_predicate(tree.below, block)
    )
    return left_branch.otherwise(_tree_to_predicate(tree.above, block))
