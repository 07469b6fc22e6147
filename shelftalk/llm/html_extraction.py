"""Main text extraction: train the block labeller on a bounded sample, then label every page without a shuffle."""

from collections.abc import Iterator, Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.llm.block_labeller import BlockLabeller, Pages, train
from shelftalk.llm.html_blocks import parse_leaf_blocks
from shelftalk.llm.html_lessons import build_training_pages
from shelftalk.llm.workers import (
    WorkerSingleton,
    apply_to_batches,
    iter_slices,
    sanitize_utf8,
)

MAX_PAGES = 192
MAX_PAGE_BYTES = 2**18
N_LAYOUTS = 768
_OVERSAMPLING = 8


def fit_labeller(
    pages: DataFrame,
    max_pages: int = MAX_PAGES,
    max_page_bytes: int = MAX_PAGE_BYTES,
    seed: int = 42,
) -> BlockLabeller:
    """Train on a hash-based sample of up to ``max_pages`` distinct ``html`` values of at most ``max_page_bytes`` each.

    Both limits apply to training only. If there are no pages, the labeller is trained on synthetic layouts alone.
    """
    sample_key = (F.xxhash64(F.lit(seed), "html") / 2.0**64 + 0.5) * pages.count()
    keyed_pages = pages.select(
        sample_key.alias("place"), sanitize_utf8("html").alias("html")
    )
    is_eligible = (F.col("place") < _OVERSAMPLING * max_pages) & F.octet_length(
        "html"
    ).between(1, max_page_bytes)
    sample = (
        keyed_pages.filter(is_eligible).distinct().orderBy("place").limit(max_pages)
    )
    return train(
        build_training_pages([row.html for row in sample.collect()], N_LAYOUTS, seed),
        seed,
    )


def extract_main_text(
    spark: SparkSession, labeller: BlockLabeller, html: Column | str
) -> Column:
    """Extract the main content blocks from a page of any size, one per line in document order.

    Returns an empty string for pages that are null, empty or have no main text. Malformed markup yields the same text
    as it would in a browser. A page's result does not depend on any other row.
    """
    shared_labeller = WorkerSingleton(spark, BlockLabeller, *labeller)

    def extract_batch(batch: pa.Array) -> Iterator[str]:
        for pages in iter_slices(batch):
            yield from extract_main_text_batch(shared_labeller.get(), pages.to_pylist())

    return apply_to_batches(extract_batch, sanitize_utf8(html), "string")


def extract_main_text_batch(labeller: BlockLabeller, pages: Sequence[str]) -> list[str]:
    """Extract the main text of each page, running inference on all pages as one batch."""
    parsed_pages = [parse_leaf_blocks(page) for page in pages]
    if not any(parsed_pages):
        return [""] * len(pages)
    is_main = iter((labeller.probabilities(Pages.of(parsed_pages)) > 0.5).tolist())
    return [
        "\n".join(compress((block.text for block in blocks), is_main))
        for blocks in parsed_pages
    ]
