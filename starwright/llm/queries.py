"""Corpus jobs over the tables of a folder, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.session import scratch_path

from . import byte_bpe
from .jaccard_join import similar_components
from .main_text import extract_main_text
from .quality_model import learns, score_quality, train
from .quality_rules import judge_quality
from .repeated_spans import remove_repeated_spans
from .retrieval_packing import pack
from .sharding import balanced_shards
from .source_divergence import divergent_sources
from .spot_signatures import fingerprints
from .tables import read_table
from .warc import archive_pages, id_of, read_chunks
from .whitening import whiten


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by similar 4-word shingles (Jaccard of 0.85 or more)."""
    return similar_components(read_table(spark, folder, "documents"), n=4, similarity=85)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes that
    they decode to, to compare tokenised corpora without moving them."""
    out = byte_bpe.decode(byte_bpe.encode(read_table(spark, folder, "documents")))
    return out.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_span_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of 50-byte strings held by earlier documents takes
    from every document, with a digest of what is left."""
    out = remove_repeated_spans(read_table(spark, folder, "documents"), length=50)
    return out.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt into 16 contiguous shards of nearly equal bytes."""
    out = balanced_shards(read_table(spark, folder, "documents"), shards=16)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, with a
    checksum of each piece's ids."""
    out = pack(read_table(spark, folder, "documents"), window=4096)
    return out.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    out = judge_quality(read_table(spark, folder, "documents"))
    return out.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score of every document. A fifth of the labelled
    documents is held out of the learning, to measure it."""
    docs = read_table(spark, folder, "documents")
    out = score_quality(docs.select("doc_id", "text"), train(docs, read_table(spark, folder, "labels")))
    return out.select("row.doc_id", "score").select("doc_id", (~learns("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Spot-signature fingerprints of all documents, with their likeness to an
    edited copy and to the next document, to see how well they tell both apart."""
    return fingerprints(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    out = extract_main_text(read_table(spark, folder, "pages"))
    return out.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Sources of each language by how far their vocabulary lies apart, and the
    terms that set each source off from its language, to audit a corpus mix."""
    return divergent_sources(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding, a row each."""
    out = whiten(read_table(spark, folder, "embeddings")).select("vec_id", "n", "deviation", F.inline("axes"))
    return out.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archive written from all pages holds of each, as read back."""
    pages = read_table(spark, folder, "pages")
    archives = archive_pages(pages, scratch_path(spark, "archives"))
    page = lambda name: id_of(name, pages.schema["page_id"].dataType.simpleString())
    return read_chunks(archives).where("last").select(
        page("record_id").alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
