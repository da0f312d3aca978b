"""Extract the main text of web pages using a recurrent block labeller."""

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.batches import broadcast_model, slices
from pulselake.llm.block_features import BlockFeatures, extract_features
from pulselake.llm.block_labeller import BlockLabeller
from pulselake.llm.frames import encode_utf8
from pulselake.llm.html_blocks import Block, leaf_blocks
from pulselake.llm.page_layouts import SyntheticPageGenerator, infer_labels_from_markup

_MAX_BATCH_HTML_BYTES = 1 << 20
# Real pages are oversampled in training until there is at least one per this many synthetic pages.
_SYNTHETIC_PAGES_PER_REAL_PAGE = 4


def fit_labeller(
    pages: DataFrame,
    *,
    sample_pages: int = 300,
    sample_page_bytes: int = 200_000,
    composed_pages: int = 2000,
    steps: int = 400,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on the `html` column of `pages`.

    Up to `sample_pages` distinct pages of at most `sample_page_bytes` each are sampled by hash. The model is trained
    on the sampled pages whose markup identifies an article, plus `composed_pages` synthetic pages generated from the
    sample's words. With empty input it still learns the common layouts.
    """
    # Downsample first, so that each task does not contribute a full sample of its own to the limit.
    stride = max(pages.count() // (2 * sample_pages), 1)
    page_hash = F.xxhash64("html", F.lit(seed))
    sample = (
        pages.select(encode_utf8("html").alias("html"))
        .filter(
            F.length("html").between(1, sample_page_bytes) & (page_hash % stride == 0)
        )
        .distinct()
        .orderBy(page_hash)
        .limit(sample_pages)
    )
    parsed_pages = [
        leaf_blocks(row.html.decode(errors="replace")) for row in sample.collect()
    ]
    generator = SyntheticPageGenerator(
        [word for blocks in parsed_pages for block in blocks for word in block.words],
        seed,
    )
    real_examples = [
        _build_training_example(blocks, labels)
        for blocks in parsed_pages
        if (labels := infer_labels_from_markup(blocks))
    ]
    synthetic_examples = [
        _build_training_example(*generator.page()) for _ in range(composed_pages)
    ]
    oversample_factor = (
        composed_pages // (_SYNTHETIC_PAGES_PER_REAL_PAGE * max(len(real_examples), 1))
        + 1
    )
    return BlockLabeller(seed).fit(
        real_examples * oversample_factor + synthetic_examples, steps, seed
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add `text`, the blocks of the full `html` that `labeller` classifies as main text, and its length `n_chars`.

    Character references are decoded, and whitespace within and between blocks is collapsed to single spaces. A page
    that is null, empty or has no main text produces an empty string. Rows are processed independently, so there is
    no shuffle, duplicate rows get the same text and empty input stays empty. Existing `text` and `n_chars` columns
    are overwritten.
    """
    broadcast_labeller = broadcast_model(pages.sparkSession, labeller)

    @F.arrow_udf("string")
    def main_text_udf(html_pages: pa.Array) -> pa.Array:
        batches = (
            html_pages[batch_slice].to_pylist()
            for batch_slice in slices(html_pages, _MAX_BATCH_HTML_BYTES)
        )
        texts = [
            pa.array(_extract_main_texts(batch, broadcast_labeller.value), pa.string())
            for batch in batches
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return pages.withColumn("text", main_text_udf(encode_utf8("html"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _build_training_example(
    blocks: list[Block], labels: list[bool]
) -> tuple[BlockFeatures, np.ndarray]:
    return extract_features([blocks]), np.array(labels)


def _extract_main_texts(
    html_pages: Sequence[bytes], labeller: BlockLabeller
) -> Iterator[str]:
    pages = [leaf_blocks(html.decode(errors="replace")) for html in html_pages]
    is_main_text = (
        labeller.logits(extract_features(pages)) > 0
        if any(pages)
        else np.zeros(0, bool)
    )
    for blocks, labels in zip(
        pages, np.split(is_main_text, np.cumsum(list(map(len, pages))))
    ):
        yield " ".join([" ".join(block.words) for block in compress(blocks, labels)])
