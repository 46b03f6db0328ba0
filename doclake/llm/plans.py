"""Predefined pipelines that run the corpus operators on a data directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``) and ``embeddings.parquet`` (``vec_id``, ``embedding``, ``label``). Large outputs, such
as token ids, are reported as digests that can be compared across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doclake.llm.bpe import encode_documents
from doclake.llm.chunk_dedup import deduplicate_chunks
from doclake.llm.jaccard.join import link_similar_documents
from doclake.llm.language import identify_languages, train_language_filters
from doclake.llm.licenses import LICENSE_NAMES, scan_licenses
from doclake.llm.mixing import mix_sources, word_count
from doclake.llm.pieces import default_tokenizer_path
from doclake.llm.pii.detection import find_personal_data, train_on_corpus
from doclake.llm.pii.patterns import PATTERN_KINDS
from doclake.llm.projection_forest import link_near_embeddings
from doclake.llm.token_files import read_token_files, write_token_files
from doclake.plans.dataset import load_table
from doclake.storage.scratch import scratch_path

END_OF_DOCUMENT_ID = 2


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report the removals per document."""
    return deduplicate_chunks(_load_texts(spark, data_dir))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a corpus-sized mix, using temperature sampling to weight sources more evenly."""
    docs = load_table(spark, data_dir, "documents")
    token_counts = docs.select("doc_id", "source", word_count().alias("n_tokens"))
    return mix_sources(token_counts, F.col("n_tokens"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, component and ``kept`` flag."""
    return link_near_embeddings(load_table(spark, data_dir, "embeddings"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` of training for evaluation."""
    docs = load_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_documents(
        _load_texts(spark, data_dir), default_tokenizer_path(), decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched ones."""
    docs = _load_texts(spark, data_dir)
    detections = find_personal_data(docs, train_on_corpus(docs))
    pattern_matches = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        matches = F.filter(pattern_matches, lambda span: span.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return detections.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a license family, and all licenses it matches."""
    scanned = scan_licenses(_load_texts(spark, data_dir))
    name_matches = F.filter("licenses", lambda match: match.label.isin(*LICENSE_NAMES))

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches.start).alias("first_word"),
        F.array_max(name_matches.start).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        "score",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        _load_texts(spark, data_dir),
        output_dir,
        default_tokenizer_path(),
        END_OF_DOCUMENT_ID,
    )
    stored_tokens = read_token_files(spark, output_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return link_similar_documents(_load_texts(spark, data_dir))


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")
