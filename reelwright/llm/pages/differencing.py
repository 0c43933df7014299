"""Extract the main text of each page by diffing it against the pages with the closest URLs.

Pages at adjacent paths on a host use the same template, so the lines they share are boilerplate.
Pairing and alignment use only line hashes; the HTML is compressed and shuffled once, for the join
with its shared line indices.
"""

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import struct_array
from reelwright.llm.pages.lines import parse_lines
from reelwright.llm.pages.selection import (
    select_article_lines,
    longest_common_subsequence,
)
from reelwright.llm.tables import (
    with_kernel_columns,
    add_row_position,
    deduplicate_by_key,
    checkpoint_rows,
)
from reelwright.llm.texts import iter_chunk_slices

# Group 1 is the host. Group 2 is the path, without index file, HTML extension or trailing slash.
_URL_PATTERN = r"^(?:(?:[^:/?#]+:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*?)(?:(?:/index)?\.html?|/)?(?:[?#]|$)"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article text from pages with columns ``page_id, url, html``.

    Returns ``page_id, url, text, n_chars, n_shared_lines``, where ``text`` is the article's blocks
    in page order, joined by single spaces. Lines shared with neighboring pages are removed. So are
    blocks marked up as menus, ads, forms, comments or similar, since these often vary between pages.

    A page with a null URL, or at the only path of its host, has no neighbor and is filtered by its
    markup alone. Null or empty HTML yields empty text, and long HTML is never truncated. Rows with
    a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    html = F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html")
    pages = deduplicate_by_key(pages.select("page_id", "url", html), "page_id")
    compressed = with_kernel_columns(
        pages, _compress_html, "html binary", html=F.col("html")
    )
    joined = compressed.join(
        checkpoint_rows(find_shared_lines(pages)), "page_id", "left"
    )
    inputs = {name: F.col(name) for name in ("html", "shared")}
    return with_kernel_columns(
        joined, _extract_articles, "text string", **inputs
    ).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        F.zeroifnull(F.array_size("shared")).alias("n_shared_lines"),
    )


def find_shared_lines(pages: DataFrame) -> DataFrame:
    """Return ``page_id, shared``, the indices of the lines that align with the nearest page.

    A page's neighbors are the previous and next paths of its host in sort order, each represented
    by its lowest ``page_id``. The nearest shares the most leading directories with it. On a tie, a
    line must appear in both, so that a duplicate of the article in one does not remove its text.
    """
    host, path = (F.regexp_extract("url", _URL_PATTERN, group) for group in (1, 2))
    with_paths = pages.where("url IS NOT NULL").withColumns(
        {"host": F.lower(host), "path": path}
    )
    with_keys = with_kernel_columns(
        with_paths, _compute_line_keys, "keys array<bigint>", html=F.col("html")
    )
    page_keys = checkpoint_rows(
        with_keys.select("page_id", "host", "path", "keys")
    ).where(F.size("keys") > 0)
    path_keys = page_keys.groupBy("host", "path").agg(
        F.min_by("keys", "page_id").alias("keys")
    )
    # Number paths globally: a window partitioned by host would put a large host in a single task.
    exploded = add_row_position(path_keys, "host", "path").withColumn(
        "step", F.explode(F.lit([-1, 0, 1]))
    )
    is_self = F.col("step") == 0
    neighbors = (
        exploded.groupBy("host", (F.col("position") + F.col("step")).alias("position"))
        .agg(
            F.max(F.when(is_self, F.col("path"))).alias("path"),
            F.collect_list(F.when(~is_self, F.struct("path", "keys"))).alias(
                "neighbors"
            ),
        )
        .where(F.size("neighbors") > 0)
    )
    inputs = {name: F.col(name) for name in ("path", "keys", "neighbors")}
    paired = page_keys.join(neighbors, ["host", "path"])
    aligned = with_kernel_columns(paired, _align_lines, "shared array<int>", **inputs)
    return aligned.where(F.size("shared") > 0).select("page_id", "shared")


def _compute_line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
    for chunk in _iter_html_chunks(batches):
        keys = [
            [line.key() for line in parse_lines(html)]
            for html in chunk["html"].to_pylist()
        ]
        yield struct_array(keys=pa.array(keys, pa.list_(pa.int64())))


def _align_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
    def find_shared_indices(
        path: str, keys: list[int], neighbors: list[dict]
    ) -> list[int]:
        prefix_depths = [
            commonprefix([path, other["path"]]).count("/") for other in neighbors
        ]
        nearest = (
            other
            for other, depth in zip(neighbors, prefix_depths)
            if depth == max(prefix_depths)
        )
        alignments = (
            set(longest_common_subsequence(keys, other["keys"])) for other in nearest
        )
        return sorted(set.intersection(*alignments))

    for batch in batches:
        indices = [
            find_shared_indices(**page.as_py()) for page in batch.to_struct_array()
        ]
        yield struct_array(shared=pa.array(indices, pa.list_(pa.int32())))


def _compress_html(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
    codec = zstandard.ZstdCompressor(level=1)
    for chunk in _iter_html_chunks(batches):
        compressed = [codec.compress(page.as_buffer()) for page in chunk["html"]]
        yield struct_array(html=pa.array(compressed, pa.binary()))


def _extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
    codec = zstandard.ZstdDecompressor()

    def extract_article(compressed: bytes, shared: list[int] | None) -> str:
        lines = parse_lines(codec.decompress(compressed).decode())
        return " ".join(
            line.text for line in select_article_lines(lines, set(shared or ()))
        )

    for chunk in _iter_html_chunks(batches):
        texts = map(
            extract_article, chunk["html"].to_pylist(), chunk["shared"].to_pylist()
        )
        yield struct_array(text=pa.array(texts, pa.string()))


def _iter_html_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["html"])
    )
