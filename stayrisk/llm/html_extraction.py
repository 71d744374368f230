"""Extract the main text from web pages.

Each page is parsed into a sequence of leaf blocks (`html_blocks`). A conditional random field
(`crf`), trained on labelled pages, jointly classifies the blocks as main content or boilerplate.
"""

from collections.abc import Sequence
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stayrisk.functions.literals import sql_name
from stayrisk.llm.corpus import bounded_sample, map_text_batches, clean_text
from stayrisk.llm.crf import ChainCrf
from stayrisk.llm.html_blocks import leaf_blocks
from stayrisk.llm.ragged import Batches, split_batches


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 2000, max_bytes: int = 32 * 1024 * 1024
) -> ChainCrf:
    """Train a CRF on pages with `html` and `main_blocks` (the text of each main content block).

    Samples at most `max_pages` distinct pages and `max_bytes` of HTML. Pages with null labels are
    skipped. A model trained on no pages classifies every block as boilerplate.
    """
    pages = labelled_pages.where(col("main_blocks").isNotNull())
    pages = pages.select(clean_text("html").alias("html"), "main_blocks")
    sequences, labels = [], []
    for html, main_blocks in sorted(
        bounded_sample(pages, "html", max_pages, max_bytes).collect()
    ):
        blocks, main_texts = leaf_blocks(html), {
            " ".join(text.split()) for text in main_blocks if text
        }
        sequences.append([block.features for block in blocks])
        labels += [block.text in main_texts for block in blocks]
    return ChainCrf.fit(sequences, np.array(labels, int))


def extract_main_text(
    pages: DataFrame, model: ChainCrf, keep_cols: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return `keep_cols` and `text`, the main content blocks joined by spaces, for each page.

    Null or empty `html` produces an empty string, and duplicate rows are processed separately.
    Pages are never truncated, and no shuffle is performed.
    """
    col_aliases = [f"kept_{i}" for i in range(len(keep_cols))]
    df = pages.select(*map(sql_name, keep_cols), clean_text("html")).toDF(
        *col_aliases, "text"
    )
    return map_text_batches(df, partial(_extract_batches, model), df.schema).toDF(
        *keep_cols, "text"
    )


def _extract_batches(model: ChainCrf, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        pages = list(map(leaf_blocks, batch["text"].to_pylist()))
        labels = iter(
            model.decode(
                [[block.features for block in page] for page in pages]
            ).tolist()
        )
        main_blocks = (
            compress(page, list(islice(labels, len(page)))) for page in pages
        )
        texts = [" ".join(block.text for block in blocks) for blocks in main_blocks]
        yield batch.drop_columns("text").append_column(
            "text", pa.array(texts, pa.string())
        )
