"""Train the block labeller on a web crawl and extract the main text from each page."""

from functools import partial
from itertools import compress, islice
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from daybook.llm import arrays
from daybook.llm.frames import bounded_sample
from daybook.llm.html.blocks import split_page
from daybook.llm.html.features import extract_page_features
from daybook.llm.html.labeller import BlockLabeller, train_labeller
from daybook.llm.html.layouts import generate_synthetic_page
from daybook.llm.html.regions import block_regions, infer_labels_from_markup
from daybook.llm.runtime import make_text_udf, sanitize_text

# Synthetic pages also use prefixes of this text, in case the sample contains too little text.
_FILLER_TEXT = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut "
    "labore et dolore magna aliqua. " * 4
).split()


def fit_labeller(
    pages: DataFrame,
    *,
    sample_pages: int = 300,
    sample_page_bytes: int = 200_000,
    layouts: int = 2000,
    steps: int = 300,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller without manual labels. Training is deterministic for the same pages.

    Samples up to ``sample_pages`` pages of at most ``sample_page_bytes`` each. Pages with article
    markup are labelled from that markup, and paragraphs from the whole sample are used to generate
    ``layouts`` synthetic pages (see :mod:`layouts`). Empty input trains on synthetic pages only.
    """
    html_df = pages.select(sanitize_text("html").alias("html"))
    eligible_df = html_df.filter(octet_length("html") <= sample_page_bytes)
    sample = [
        split_page(row.html)
        for row in bounded_sample(eligible_df, sample_pages).collect()
    ]

    paragraphs = [
        block.text
        for page in sample
        for block, region in zip(page.blocks, block_regions(page))
        if not (block.link_chars or region.furniture)
    ]
    paragraphs += [
        " ".join(_FILLER_TEXT[:count]) + "." for count in range(1, len(_FILLER_TEXT))
    ]
    rng = Random(seed)
    labelled = [(page, infer_labels_from_markup(page)) for page in sample]
    labelled += [generate_synthetic_page(paragraphs, rng) for _ in range(layouts)]
    examples = [
        (extract_page_features([page]), np.array(labels))
        for page, labels in labelled
        if labels
    ]
    return train_labeller(examples, steps, seed)


def main_texts(labeller: BlockLabeller, html_batch: pa.Array) -> pa.Array:
    """Return the blocks classified as main text for each page, joined by newlines."""
    pages = [split_page(html) for html in arrays.to_python_list(html_batch)]
    predictions = iter((labeller.logits(extract_page_features(pages)) > 0).tolist())
    main_blocks = (
        compress(page.blocks, list(islice(predictions, len(page.blocks))))
        for page in pages
    )
    return pa.array(
        ["\n".join(block.text for block in blocks) for blocks in main_blocks],
        pa.string(),
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add or replace a ``text`` column with the article text extracted from ``html``.

    Menus, headers, footers, sidebars, notices, ads, forms and comments are removed. Character
    references are decoded, whitespace within a block is collapsed to a single space, and blocks
    are joined by newlines. A block with a predicted probability of exactly 0.5 is excluded.

    Every block is classified, regardless of page length. A null or empty page, or one without an
    article, yields an empty string. Rows are processed independently, so there is no shuffle,
    duplicate rows get identical text, and empty input gives an empty result.
    """
    extract_udf = make_text_udf(
        pages.sparkSession, partial(main_texts, labeller), "string"
    )
    return pages.withColumn("text", extract_udf(sanitize_text("html")))
