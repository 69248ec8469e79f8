"""Main text of web pages: boosted trees over page elements, decoded as a tree.

Each block element of a page is described by its kind, attribute words, depth,
siblings and the text density of its subtree. Gradient-boosted trees, trained on
invented articles in varied layouts, score every element as content or
boilerplate, and the best consistent choice over the whole tree is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.common import read_table
from panelflow.llm.page_layouts import labelled_page
from panelflow.llm.page_tree import PageTree, choose_blocks
from panelflow.models.boosting import Booster

TRAINING_PAGES = 2000
BATCH_PAGES = 256


def train_element_model(pages: int = TRAINING_PAGES, seed: int = 0) -> Booster:
    """Fit the element scores (above 0: content) on ``pages`` labelled pages."""
    rows, labels = [], []
    for k in range(pages):
        html, marks = labelled_page(seed + k)
        rows.append(PageTree(html).features())
        labels += marks
    x, y = np.concatenate(rows), np.array(labels, float)
    return Booster(n_trees=60, rate=0.3, min_leaf=10).fit(x[y != 0], y[y != 0])


def main_texts(pages: list[str | None], model: Booster) -> list[str]:
    """Main text of each page: its content blocks, joined by empty lines."""
    trees = [PageTree(html or "") for html in pages]
    scores = model.predict(np.concatenate([t.features() for t in trees]))
    parts = np.split(scores, np.cumsum([len(t.tags) for t in trees])[:-1])
    return ["\n\n".join(choose_blocks(t, s)) for t, s in zip(trees, parts, strict=True)]


def extract_text(pages: DataFrame, model: Booster) -> DataFrame:
    """Extract the main text of every row of ``pages`` (html, ...).

    Returns ``page`` (the input row) and ``text``. White space inside a block
    becomes one blank, and blocks are joined by an empty line. Null, empty and
    text-free pages give an empty text. Nothing is cut off, however long the page.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([t for at in range(0, len(html), BATCH_PAGES) for t in main_texts(list(html[at : at + BATCH_PAGES]), model)], dtype=object)

    return pages.select(F.struct(*(pages[c] for c in pages.columns)).alias("page"), extract(pages["html"]).alias("text"))


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(read_table(spark, folder, "pages"), train_element_model()).select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars")
    )
