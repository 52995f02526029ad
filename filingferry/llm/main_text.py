"""Main text extraction from web pages, using the text and punctuation ratios of their tag paths.

The features follow Wu et al., "Web News Extraction via Path Ratios" (2013). Pages are
independent, so their blocks stay in one array per row and no shuffle is needed.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from filingferry.llm.frames import let, make_text_udf, with_derived_columns
from filingferry.llm.html_blocks import BLOCK_SCHEMA, extract_text_blocks

_PUNCTUATION_PATTERN = "[.,;:!?…。，、；：！？،؟।]"
# Weight of a path's ratios by page region. Regions marked up as boilerplate get no weight.
_REGION_WEIGHTS = {"article": 25.0, "main": 5.0, "page": 1.0}
# Smoothing weight for paths in a parent or child container. Paths in the same container get 1.
_NEIGHBOUR_WEIGHT = 0.15


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Extract the article from each row's ``html`` into ``text``, replacing any such column.

    Text length and punctuation are summed for each tag path, smoothed over neighbouring paths and
    fused into one score. The blocks of all paths that reach ``threshold`` times the page's best
    score are joined by blank lines, with HTML entities decoded and whitespace collapsed.
    Null, empty and boilerplate-only pages yield an empty string. Rows are processed independently.
    """
    blocks_type = to_arrow_type(DataType.fromDDL(f"array<{BLOCK_SCHEMA}>"))

    def parse_blocks(htmls: pa.Array) -> pa.Array:
        contents = htmls.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [extract_text_blocks(c.decode(errors="replace")) for c in contents],
            blocks_type,
        )

    def extract_article(blocks: Column) -> dict[str, Column]:
        scores = let(let(_measure_blocks(blocks), _path_ratios), _fused_scores)
        content_blocks = let(
            let(scores, lambda scores: _paths_meeting_threshold(scores, threshold)),
            lambda ids: F.filter(
                blocks, lambda block: F.array_contains(ids, block["path"]["id"])
            ),
        )
        return {"text": F.array_join(content_blocks["text"], "\n\n")}

    return with_derived_columns(
        pages,
        make_text_udf(parse_blocks, f"array<{BLOCK_SCHEMA}>")("html"),
        extract_article,
    )


def _array_sum(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda acc, item: acc + value_fn(item))


def _measure_blocks(blocks: Column) -> Column:
    def measure_block(block: Column) -> Column:
        # Headlines often link to their own article, so don't treat their links as navigation.
        is_headline = (block["path"]["tag"] == "h1") & (
            block["path"]["region"] == "article"
        )
        return F.struct(
            block["path"].alias("path"),
            F.length(block["text"]).alias("n_chars"),
            F.when(is_headline, 0)
            .otherwise(block["n_link_chars"])
            .alias("n_link_chars"),
            F.regexp_count(block["text"], F.lit(_PUNCTUATION_PATTERN)).alias("n_marks"),
        )

    return F.transform(blocks, measure_block)


def _path_ratios(blocks: Column) -> Column:
    """Compute each path's ``text`` and ``marks`` ratios, and its fraction of non-link text.

    A ratio is the geometric mean of the path's total and of its mean per block, so that neither
    one long notice nor many short menu items outweigh an article.
    """
    weights = F.map_from_arrays(
        F.lit([*_REGION_WEIGHTS]), F.lit([*_REGION_WEIGHTS.values()])
    )

    def compute_ratios(path: Column, path_blocks: Column) -> Column:
        scale = F.try_element_at(weights, path["region"]) / F.sqrt(F.size(path_blocks))
        n_non_link_chars = _array_sum(
            path_blocks, lambda block: block["n_chars"] - block["n_link_chars"]
        )
        return F.struct(
            path.alias("path"),
            (scale * n_non_link_chars).alias("text"),
            (scale * _array_sum(path_blocks, lambda block: block["n_marks"] + 1)).alias(
                "marks"
            ),
            (
                n_non_link_chars
                / _array_sum(path_blocks, lambda block: block["n_chars"])
            ).alias("plain_share"),
        )

    def aggregate_path(path: Column) -> Column:
        path_blocks = F.filter(blocks, lambda block: block["path"]["id"] == path["id"])
        return let(path_blocks, lambda path_blocks: compute_ratios(path, path_blocks))

    all_paths = F.transform(F.array_distinct(blocks["path"]), aggregate_path)
    return F.filter(all_paths, lambda path: path["text"] > 0)


def _smoothing_kernel(path: Column, other: Column) -> Column:
    """Return the smoothing weight of ``other``. Headings also group with the container they head."""
    is_child = other["outer"] == path["container"]
    is_sibling = other["outer"] == path["outer"]
    is_heading_of_other = (
        path["tag"].isin("h1", "h2") & is_child | (path["tag"] == "h1") & is_sibling
    )
    return (
        F.when(is_heading_of_other & (other["region"] != "article"), 1.0)
        .when(other["region"] != path["region"], 0.0)
        .when(other["container"] == path["container"], 1.0)
        .when(is_child | (other["container"] == path["outer"]), _NEIGHBOUR_WEIGHT)
        .otherwise(0.0)
    )


def _fused_scores(paths: Column) -> Column:
    def score_path(ratios: Column) -> Column:
        def smooth(field: str) -> Column:
            return _array_sum(
                paths,
                lambda other: _smoothing_kernel(ratios["path"], other["path"])
                * other[field],
            )

        fused = F.sqrt(smooth("text") * smooth("marks")) * ratios["plain_share"]
        return F.struct(ratios["path"]["id"].alias("id"), fused.alias("score"))

    return F.transform(paths, score_path)


def _paths_meeting_threshold(scores: Column, threshold: float) -> Column:
    """Return the ids of the paths that score at least ``threshold`` times the best score."""
    cutoff = threshold * F.array_max(scores["score"])
    return let(
        cutoff, lambda cutoff: F.filter(scores, lambda path: path["score"] >= cutoff)
    )["id"]
