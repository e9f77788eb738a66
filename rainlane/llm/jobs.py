"""Jobs that run each corpus operator on a directory of Parquet tables: ``documents``, ``pages`` and ``embeddings``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.llm.exact_dedup import mark_exact_duplicates, remove_whitespace
from rainlane.llm.jaccard_join import find_similar_groups
from rainlane.llm.language_id import fit_languages, identify_languages
from rainlane.llm.language_model import score_documents
from rainlane.llm.packing import bucket_pieces, cut_into_pieces
from rainlane.llm.pieces import encode_documents
from rainlane.llm.quality import fit_quality, score_quality
from rainlane.llm.sharding import assign_shards
from rainlane.llm.top_k import top_inner_products
from rainlane.llm.warc import list_records, read_chunks, write_archives
from rainlane.operators.frames import repartition_small_scan
from rainlane.sources.tables import table_path
from rainlane.workspace import unique_work_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def nearest_embeddings(
    spark: SparkSession, tables_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_every``.

    Components are first rounded down to multiples of 1/256 and scaled to integers, which makes scores exact.
    """
    quantize_expr = "transform(embedding, x -> if(abs(x) < double('inf'), floor(256 * double(x)), NULL)) AS embedding"
    vectors = _read_table(spark, tables_dir, "embeddings").selectExpr(
        "vec_id", quantize_expr
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def archived_pages(
    spark: SparkSession, tables_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list each page's record with its payload digest."""
    output_dir = archive_dir or unique_work_path(spark, "archives")
    write_archives(_read_table(spark, tables_dir, "pages"), output_dir)
    records = list_records(read_chunks(spark, output_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark exact duplicates, ignoring whitespace, with the id to keep and the digest of the normalised text."""
    digest = F.sha2(remove_whitespace("text"), 256).alias("text_sha256")
    marked = mark_exact_duplicates(
        _read_table(spark, tables_dir, "documents").select("doc_id", "text", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """List each document's shard and slot, with its checksum and its size in bytes including a trailing newline.

    ``law`` records the sharding strategy: balancing by row count. A document's shard then depends on the other
    documents, so ``grown_shard``, the shard its id alone would map to in a larger hash ring, is null.
    """
    text = F.coalesce("text", F.lit(""))
    line_metadata = _read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(line_metadata, shards).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with an interpolated trigram model trained on six sevenths of them."""
    held_out = _in_fold(2, of=7)
    scores = score_documents(
        _read_documents(spark, tables_dir), is_training=~held_out
    ).scores
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more."""
    return find_similar_groups(_read_documents(spark, tables_dir))


def document_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document into SentencePiece ids, and check whether they decode to the original text."""
    return encode_documents(
        _read_documents(spark, tables_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with centroids fitted on four fifths of the labelled documents."""
    docs = _read_documents(spark, tables_dir).withColumn("held_out", _in_fold(0, of=5))
    predictions = identify_languages(
        docs.select("doc_id", "held_out", "text"),
        fit_languages(docs.filter("NOT held_out")),
    )
    return predictions.drop("text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on weak labels derived from the corpus."""
    docs = _read_documents(spark, tables_dir).select("doc_id", "text")
    return score_quality(docs, fit_quality(docs)).drop("text")


def sequence_manifest(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of up to 4,096 tokens, and list them with checksums instead of token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = cut_into_pieces(
        _read_documents(spark, tables_dir), tokenizer_path, END_OF_DOCUMENT
    )
    return bucket_pieces(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def _read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_small_scan(_read_table(spark, tables_dir, "documents"), "doc_id")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
