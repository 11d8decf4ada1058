"""Extracts the main text of web pages with a graphical model on their DOM trees.

Each node has a binary state: whether its subtree contains main text. The state is inferred from the
node's tag, naming attributes, links and size, and from its parent and children (see ``tree_model``).
A one-word paragraph inside an article is therefore kept, while a long comment in a comments section
is dropped.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epitally.llm.arrays import lengths_to_offsets
from epitally.llm.dom import TEXT_TAG, parse_page
from epitally.llm.jobs import (
    bounded_sample,
    map_batches,
    get_shuffle_partitions,
    sanitize_text,
    with_kernel_columns,
)
from epitally.llm.page_features import (
    FEATURES_PER_NODE,
    N_FEATURES,
    extract_node_features,
)
from epitally.llm.tree_model import TreeModel, TreeBatch

EXAMPLE_SCHEMA = "key long, parents array<int>, depths array<int>, features array<int>, states array<int>"


def fit_content_model(
    labelled_pages: DataFrame, max_pages: int = 2000, n_steps: int = 120
) -> TreeModel:
    """Train on at most ``max_pages`` rows of ``html`` and its main ``text`` (one block per line).

    Pages are parsed on executors, and only their trees are collected to the driver. Nulls are
    treated as empty strings. With no training pages, the model keeps all text.
    """
    pages = labelled_pages.select(
        sanitize_text("html").alias("html"), sanitize_text("text")
    )
    sample = bounded_sample(pages, max_pages).repartition(
        get_shuffle_partitions(pages.sparkSession)
    )
    table = (
        map_batches(sample, _build_training_examples, EXAMPLE_SCHEMA)
        .toArrow()
        .sort_by("key")
    )
    parents, depths, features, states = (
        table[name].combine_chunks().flatten().to_numpy().astype(np.intp)
        for name in ("parents", "depths", "features", "states")
    )
    return TreeModel.fit(
        _concat_trees(parents, depths, features), states, N_FEATURES, n_steps
    )


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``text`` from all ``html`` blocks with a marginal content probability >= ``threshold``.

    Blocks are joined with newlines in document order. Null, empty or unparseable HTML yields an
    empty string. All rows and columns are preserved, except that an existing ``text`` is replaced.
    """
    model_bc = pages.sparkSession.sparkContext.broadcast(model)

    def extract(htmls: pa.Array) -> dict:
        return {
            "text": extract_main_text_batch(
                htmls.to_pylist(), model_bc.value, threshold
            )
        }

    return with_kernel_columns(pages, "html", extract, "text string")


def extract_main_text_batch(
    htmls: list[str], model: TreeModel, threshold: float = 0.5
) -> list[str]:
    """Return the main text of each page in a small batch."""
    pages = [parse_page(html) for html in htmls]
    trees = _concat_trees(
        np.array([node.parent for page in pages for node in page]),
        np.array([node.depth for page in pages for node in page]),
        np.array(
            [feature_id for page in pages for feature_id in extract_node_features(page)]
        ),
    )
    is_content = iter(model.marginals(trees)[0] >= threshold)
    return [
        "\n".join(n.text for n in page if next(is_content) and n.text) for page in pages
    ]


def _concat_trees(
    parents: np.ndarray, depths: np.ndarray, features: np.ndarray
) -> TreeBatch:
    """Batch concatenated page trees, converting page-local parent indices to batch-wide indices."""
    root_offsets = np.flatnonzero(parents < 0)[lengths_to_offsets(parents < 0)[1:] - 1]
    parents = np.where(parents < 0, -1, parents + root_offsets)
    return TreeBatch(parents, depths, features.reshape(-1, FEATURES_PER_NODE))


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            page = parse_page(row["html"])
            content_lines = {" ".join(line.split()) for line in row["text"].split("\n")}
            states = [
                int(node.tag == TEXT_TAG and node.text in content_lines)
                for node in page
            ]
            for node_index in range(len(page) - 1, 0, -1):
                states[page[node_index].parent] |= states[node_index]
            columns = {
                "parents": [node.parent for node in page],
                "depths": [node.depth for node in page],
                "features": extract_node_features(page),
                "states": states,
            }
            arrays = {
                name: pa.array([values], pa.list_(pa.int32()))
                for name, values in columns.items()
            }
            yield pa.record_batch({"key": [zlib.crc32(row["html"].encode())], **arrays})
