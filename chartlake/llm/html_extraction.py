"""Extract main text from HTML by classifying text blocks with a decision tree (Kohlschütter et al., 2010)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartlake.llm.batches import with_arrow_columns
from chartlake.llm.html_blocks import (
    FEATURES,
    extract_block_features,
    extract_text_blocks,
)
from chartlake.llm.learning import collect_training_sample
from chartlake.llm.trees import Binning, Tree, fit_tree, predict
from chartlake.runtime import scratch_space

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class BlockTree:
    """Decision tree over the binned block `FEATURES`. Negative leaf values indicate boilerplate."""

    binning: Binning
    tree: Tree

    def extract(self, pages: DataFrame, html_col: str = "html") -> DataFrame:
        """Add a `text` column with each page's content blocks in order, separated by blank lines. Does not shuffle.

        Null, empty and contentless pages yield an empty string. Malformed HTML is parsed on a best-effort basis, and
        parsing time is linear in page size. Duplicate rows are preserved, empty input gives empty output, and an
        existing `text` column is overwritten. Blocks in a leaf with tied labels are treated as content.
        """
        return with_arrow_columns(
            pages,
            html_col,
            lambda batch: {"text": self.main_texts(batch.to_pylist())},
            "text string",
        )

    def main_texts(self, pages: list[str | None]) -> list[str]:
        page_blocks = [extract_text_blocks(page) for page in pages]
        features = np.array(
            [row for blocks in page_blocks for row in extract_block_features(blocks)],
            float,
        )
        is_content = iter(
            predict(self.tree, self.binning.apply(features.reshape(-1, len(FEATURES))))
            >= 0
        )
        return [
            BLOCK_SEPARATOR.join([block.text for block in blocks if next(is_content)])
            for blocks in page_blocks
        ]


def fit_block_tree(
    labelled_pages: DataFrame, max_depth: int = 10, max_blocks: int = 100_000
) -> BlockTree:
    """Train on at most `max_blocks` blocks sampled from pages with `html` and ground-truth `main_text` columns.

    If there are no labelled blocks, the tree classifies every block as content.
    """
    with scratch_space(labelled_pages.sparkSession) as materialize:
        features, labels = collect_training_sample(
            materialize(label_blocks(labelled_pages)), len(FEATURES), max_blocks
        )
    binning = Binning.fit(features, 64)
    return BlockTree(
        binning,
        fit_tree(
            binning.apply(features), 2 * labels - 1, np.ones(len(labels)), max_depth
        ),
    )


def label_blocks(labelled_pages: DataFrame) -> DataFrame:
    """Return each block's `text`, `features` and `label` (1 if it matches a block of `main_text`, otherwise 0)."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "text": pa.string(),
                "features": pa.list_(pa.float64()),
                "label": pa.int32(),
            }
        )
        for page in (page for batch in batches for page in batch.to_pylist()):
            blocks, content_texts = extract_text_blocks(page["html"]), set(
                page["main_text"].split(BLOCK_SEPARATOR)
            )
            texts = [block.text for block in blocks]
            features = [[*map(float, row)] for row in extract_block_features(blocks)]
            yield pa.record_batch(
                [texts, features, [int(text in content_texts) for text in texts]],
                schema=schema,
            )

    valid_pages = labelled_pages.select("html", "main_text").dropna(subset="main_text")
    return valid_pages.mapInArrow(
        label_batches, "text string, features array<double>, label int"
    )
