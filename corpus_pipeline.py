"""Build training sequences from raw documents: language and quality filtering, deduplication and packing.

Every stage takes the Spark session, the previous stage's output and the input tables directory.
All but the last return the documents that pass their filter and preserve the schema, including extra columns.
Every stage returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.llm.exact_dedup import drop_exact_duplicates
from rainlane.llm.frames import store, unwrap_row, wrap_row
from rainlane.llm.jaccard_join import drop_near_duplicates
from rainlane.llm.jobs import END_OF_DOCUMENT, PACKING_TOKENIZER, resolve_tokenizer_path
from rainlane.llm.language_id import fit_languages, identify_languages
from rainlane.llm.packing import pack_documents
from rainlane.llm.quality import fit_quality, score_quality
from rainlane.session import build_session
from rainlane.sources.folders import child
from rainlane.sources.tables import table_path
from rainlane.workspace import unique_work_path, temporary_workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in the labelled rows."""
    classified_df = identify_languages(
        docs.select(wrap_row(docs), "text"), fit_languages(docs)
    )
    return unwrap_row(classified_df.filter(~F.col("rejected")))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, blank or rated low quality by the weakly supervised classifier."""
    scored_df = score_quality(docs.select(wrap_row(docs), "text"), fit_quality(docs))
    return unwrap_row(scored_df.filter("keep"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and texts differing only in whitespace, keeping the longest, then the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into numbered sequences with power-of-two lengths, treating null text as empty."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the sequences to ``output`` or the shared work directory.

    Each stage's output is written as Parquet and read back by the next. Once it is written, the stage's
    input and intermediate tables are deleted, so at most two stages' outputs are on disk at a time.
    """
    return _write_stage(spark, sf_dir, len(STAGES) - 1, output)


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn <input>/documents.parquet into <output>/sequences.parquet, and show the sequences per length."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--input", required=True, help="the folder of the tables")
    parser.add_argument("--output", required=True, help="the folder to write into")
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    sequences_df = run(spark, options.input, child(options.output, "sequences.parquet"))
    sequences_df.groupBy("length").count().sort("length").show()


def _write_stage(
    spark: SparkSession, sf_dir: str, number: int, path: str | None = None
) -> DataFrame:
    name, stage = STAGES[number]
    path = path or unique_work_path(spark, name)
    with temporary_workspace(spark):
        if number:
            docs = _write_stage(spark, sf_dir, number - 1)
        else:
            docs = spark.read.parquet(table_path(sf_dir, "documents"))
        return store(stage(spark, docs, sf_dir), path)


if __name__ == "__main__":
    main()
