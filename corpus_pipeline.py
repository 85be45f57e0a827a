"""Corpus pipeline: filter, classify, deduplicate and pack raw documents into a packing plan.

Every stage takes the session, the previous stage's output, and the data directory.
All but the last preserve the input columns, including extra columns with arbitrary names.
Every stage returns an empty DataFrame for empty input.

As a ``spark-submit`` script, this exposes the ``pipeline`` job and the individual corpus jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from tabulearn.__main__ import main
from tabulearn.catalog import discover_jobs
from tabulearn.llm import jobs
from tabulearn.llm.batches import apply_row_filter
from tabulearn.llm.co_training import fit_quality_model
from tabulearn.llm.packing import build_packing_plan
from tabulearn.llm.pre_tokens import resolve_tokenizer_path
from tabulearn.llm.quality_rules import apply_quality_rules
from tabulearn.llm.simhash import drop_near_duplicates
from tabulearn.runtime import persist_as_parquet
from tabulearn.sources.tables import read_table


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible texts. Null and empty texts count as short.

    Each row is evaluated independently on its full text, so duplicate rows get the same result.
    """
    return apply_row_filter(docs, apply_quality_rules)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Co-train a classifier on the documents and their labels, and drop predicted low-quality rows.

    Ties are kept, and nothing is dropped if a class is missing from these documents' labels. Null
    text counts as empty, a null source or language is a category, and duplicates score the same.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return apply_row_filter(docs, model.score)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Identical rows are deduplicated too, and null and empty texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of 1,024 tokens.

    Long texts are split, null or empty text is one end-of-document token, and duplicates are kept.
    """
    return build_packing_plan(
        docs, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), jobs.END_OF_DOCUMENT
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = persist_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main(jobs={"pipeline": run, **discover_jobs(jobs)})
