"""Main text extraction (boilerplate removal) for web pages.

Each page is split into flat text blocks. A decision tree classifies them as content or boilerplate
using the word count and link density of each block and its neighbours (Kohlschütter et al., "Boilerplate
Detection Using Shallow Text Features", 2010), plus hints from the surrounding markup.
"""

from collections.abc import Iterable
from importlib import resources
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm import decision_tree, tasks
from tiffin.llm.decision_tree import Split, Tree
from tiffin.llm.html_blocks import (
    FEATURES,
    Region,
    compute_block_features,
    extract_text_blocks,
)
from tiffin.llm.tasks import Columns

CONTENT_MARKER = "¶"


def load_example_pages() -> list[str]:
    """Load the small set of hand-labelled pages bundled with the library."""
    pages = (
        resources.files(__package__).joinpath("labelled_pages.html").read_text("utf-8")
    )
    return pages.split("<!DOCTYPE html>")[1:]


def build_labelled_blocks(labelled_pages: Iterable[str]) -> pa.Table:
    """Build a table of block features and labels from pages whose content blocks start with ``¶``."""
    page_blocks = [extract_text_blocks(html) for html in labelled_pages]
    features = np.concatenate(
        [compute_block_features(blocks) for blocks in page_blocks]
    )
    labels = [
        block.text.startswith(CONTENT_MARKER)
        for blocks in page_blocks
        for block in blocks
    ]
    return pa.table(
        {**dict(zip(FEATURES, features.T, strict=True)), "is_content": labels}
    )


def fit_block_tree(blocks: pa.Table, max_depth: int = 6) -> Tree:
    """Train the block classifier on a small table, such as the output of ``build_labelled_blocks``.

    The tree always splits on region first. On pages without semantic markup, a short block next
    to links is usually boilerplate, but that rule must not drop the headline of a marked-up article.
    """
    features = np.column_stack([blocks[name].to_numpy() for name in FEATURES])
    labels = blocks["is_content"].to_numpy()
    regions = blocks["region"].to_numpy()
    tree = None
    for region in Region:
        subtree = decision_tree.fit_tree(
            features[regions == region], labels[regions == region], max_depth
        )
        tree = (
            Split(FEATURES.index("region"), region - 0.5, tree, subtree)
            if region
            else subtree
        )
    return tree


def extract_main_text(pages_df: DataFrame, tree: Tree) -> DataFrame:
    """Add a ``text`` column with all content blocks of ``html``, in order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. One ``<br>``
    becomes a space and two end the block. Malformed markup is parsed on a best-effort basis. Null,
    empty or content-free pages produce an empty string. Duplicate rows are kept, and empty input
    gives empty output. Other columns pass through, and an existing ``text`` is replaced.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        page_blocks = [extract_text_blocks(html) for html in batch["text"].to_pylist()]
        features = np.concatenate(
            [compute_block_features(blocks) for blocks in page_blocks]
        )
        predictions = iter(decision_tree.predict(tree, features))
        content_blocks = (compress(blocks, predictions) for blocks in page_blocks)
        return {
            "text": [
                "\n\n".join(block.text for block in blocks) for blocks in content_blocks
            ]
        }

    return tasks.with_computed_columns(
        pages_df, extract_batch, "text string", tasks.text_of("html")
    )
