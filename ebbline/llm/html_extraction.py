"""Main text extraction from web pages, using gradient-boosted trees over DOM nodes.

The model predicts the log odds that each node contains main text, and `ParsedPages.decode` turns
those into one consistent selection per page. Pages are parsed map-side, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ebbline.llm.batches import to_list_array, map_texts, pieces
from ebbline.llm.corpus import text_or_empty
from ebbline.llm.html_dom import ParsedPages
from ebbline.llm.html_examples import generate_synthetic_pages
from ebbline.llm.trees import Tree, fit_boosted, from_json, total
from ebbline.sources.files import publish_json, read_json
from ebbline.sources.tables import create_literal_table


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield features and a label for each node that contains text.

    The label is true if any text node in its subtree matches a line of the page's main text.
    """
    for batch in batches:
        main_texts = iter(batch["text"])
        for htmls in pieces(batch["html"]):
            pages = ParsedPages(htmls.to_pylist())
            lines = [set(next(main_texts).as_py().split("\n")) for _ in htmls]
            is_main = np.zeros(len(pages.index), bool)
            for node, text in pages.texts.items():
                is_main[node] = text in lines[pages.page[node]]
            has_text = pages.below(pages.chars) > 0
            rows = np.column_stack(pages.features())[has_text]
            features = to_list_array(
                pa.array(rows.ravel()), np.full(len(rows), rows.shape[1])
            )
            yield pa.record_batch(
                {"features": features, "label": pages.below(is_main)[has_text] > 0}
            )


def _extract_main_texts(htmls: pa.Array, trees: Sequence[Tree]) -> pa.Array:
    pages = ParsedPages(htmls.to_pylist())
    log_odds = total(trees, pages.features()) * (pages.below(pages.chars) > 0)
    selected_nodes = np.flatnonzero(pages.decode(log_odds) & (pages.chars > 0))
    blocks = pa.array(
        [pages.texts[node] for node in selected_nodes.tolist()], pa.string()
    )
    counts = np.bincount(pages.page[selected_nodes], minlength=len(htmls))
    return pc.binary_join(to_list_array(blocks, counts), "\n")


@dataclass(frozen=True)
class Extractor:
    """Extracts main text using gradient-boosted trees over `ParsedPages.features`."""

    trees: Sequence[Tree]

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        trees: int = 24,
        max_depth: int = 7,
        max_rows: int = 200_000,
    ) -> "Extractor":
        """Train on ``html`` and its main ``text``, which must have one block per line.

        ``max_rows`` limits the number of nodes used for training.
        """
        train_df = pages.select(
            text_or_empty("html").alias("html"), text_or_empty().alias("text")
        )
        nodes = train_df.mapInArrow(
            _label_nodes, "features array<double>, label boolean"
        )
        return cls(fit_boosted(nodes, trees, max_depth, max_rows))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the extractor to a new JSON file."""
        publish_json(spark, path, {"node_trees": self.trees})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Extractor":
        """Load an extractor written by `save`."""
        return cls(list(map(from_json, read_json(spark, path)["node_trees"])))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or replace ``text`` with the article's blocks from the full ``html``, one per line.

        Character references are decoded, and whitespace within a block, including ``<br>``, is
        collapsed to one space. Malformed markup is handled much as in a browser. Null or empty
        pages and pages without an article produce an empty string. Rows are processed
        independently, so duplicates get the same result, other columns are preserved, and empty
        input produces empty output.
        """
        extract_fn = partial(_extract_main_texts, trees=self.trees)
        return pages.withColumn(
            "text", map_texts(text_or_empty("html"), extract_fn, "string")
        )


@cache
def default_extractor(
    spark: SparkSession, pages: int = 1400, seed: int = 42
) -> Extractor:
    """Return an extractor trained on `generate_synthetic_pages`, cached per session."""
    schema = {"html": "string", "text": "string"}
    return Extractor.fit(
        create_literal_table(spark, generate_synthetic_pages(pages, seed), schema)
    )
