"""Extract the main text of web pages using per-host wrapper induction."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, VariantType

from tabulearn.llm.batches import apply_arrow_udf, text_bytes, temp_column_name
from tabulearn.llm.content_slots import extract_page_text
from tabulearn.llm.host_templates import constant_blocks
from tabulearn.llm.urls import extract_host_and_path

# Approximate number of page outlines held in memory at once. Cohort wrappers are merged per host.
COHORT_PAGES = 64
_MAIN_TEXT_TYPE = pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    cohort_pages: int = COHORT_PAGES,
) -> DataFrame:
    """Replace the ``html`` column with ``text``, the main content blocks joined by newlines.

    Also adds ``n_template_blocks``, the number of the page's blocks that are constant on its host.

    Extraction uses a single wrapper per host and votes from all of that host's pages. For large
    hosts, wrappers are induced in parallel on cohorts of about ``cohort_pages`` pages and merged.
    The input is scanned twice, and the result is independent of its partitioning.

    Null or empty HTML yields empty text, and long or malformed HTML is parsed in full. If a page is
    the only one on its host, or its URL is null or has no host, only its own markup is used.
    Duplicate pages are all extracted but count once towards the template. Ties between candidate
    regions go to the first. Other columns are preserved, but existing ``text`` and
    ``n_template_blocks`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    host_hash_col, html_bytes_col, url_string_col = (
        temp_column_name() for _ in range(3)
    )
    host = extract_host_and_path(url)[0]
    temp_columns = {
        host_hash_col: F.when(host != "", F.xxhash64(host)),
        html_bytes_col: text_bytes(html),
        url_string_col: F.col(url).cast("string"),
    }
    pages_df = pages.withColumns(temp_columns).drop(html, *_MAIN_TEXT_TYPE.names)
    # Input column names may be duplicated or contain dots, so use temporary names internally.
    original_names = pages_df.columns[: -len(temp_columns)]
    pages_df = pages_df.toDF(
        *[temp_column_name() for _ in original_names], "site", "source", "address"
    )
    passthrough_schema = pages_df.schema[: len(original_names)]
    hashable_cols = [
        field.name for field in passthrough_schema if _is_hashable(field.dataType)
    ]
    pages_df = pages_df.withColumn("page", F.xxhash64("address", "source"))
    with_host_df = pages_df.filter("site IS NOT NULL").drop(*passthrough_schema.names)
    template_df = constant_blocks(with_host_df, cohort_pages)

    udf_inputs = map(F.col, ["source", "voters", "places", "votes"])
    return (
        pages_df.join(template_df, ["site", "page"], "left")
        .repartition(F.xxhash64(*hashable_cols, "page"))
        .select(
            *passthrough_schema.names,
            apply_arrow_udf(lambda: _extract_batch, _MAIN_TEXT_TYPE, *udf_inputs).alias(
                "added"
            )
        )
        .select(*passthrough_schema.names, "added.*")
        .toDF(*original_names, *_MAIN_TEXT_TYPE.names)
    )


def _is_hashable(data_type: DataType) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType)


def _extract_batch(*columns: pa.Array) -> pa.Array:
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    results = [
        extract_page_text(
            html_bytes.decode(errors="replace"),
            dict(zip(positions or [], votes or [])),
            num_voters or 0,
        )
        for html_bytes, num_voters, positions, votes in rows
    ]
    return pa.array(results, _MAIN_TEXT_TYPE)
