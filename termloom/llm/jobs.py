"""Jobs that run the corpus operators with production settings on a directory of tables."""

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, struct

from termloom.llm import fingerprints, mixing, pii
from termloom.llm.decontamination import WinnowingConfig, find_contamination
from termloom.llm.divergence import AuditConfig, audit_sources
from termloom.llm.extraction import extract_main_text
from termloom.llm.language_id import fit_language_profiles
from termloom.llm.language_model import fit_language_model
from termloom.llm.minhash import MinHash, find_near_duplicates
from termloom.llm.packing import pack_pieces
from termloom.llm.pii_candidates import BASE_KINDS
from termloom.llm.quality import fit_quality_model
from termloom.llm.sampling import fold
from termloom.llm.tokenizing import tokenize_pieces
from termloom.llm.top_k import quantize, top_k_search
from termloom.llm.vector_codes import compress_vectors
from termloom.operators.skew import lookup_join, repartition_across_cores
from termloom.sources.catalog import Catalog
from termloom.sources.scratch import materialize

QUALITY_THRESHOLD = 0.3
MIXTURE = mixing.Mixture(weights=(3, 1, 2), epochs=1.5, max_epochs=2)
SEQUENCE_TOKENS = 4096
END_ID = 1


def default_tokenizer() -> str:
    """Return the path to the word-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = Catalog(spark, data_dir)["documents"]
    return fit_language_model(docs, held_out=_in_holdout_fold(2, of=7)).scores()


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with profiles trained on three of four folds."""
    docs = Catalog(spark, data_dir)["documents"]
    held_out = _in_holdout_fold(2, of=4)
    profiles = fit_language_profiles(docs.filter(~held_out))
    return (
        repartition_across_cores(docs)
        .select("doc_id", held_out, profiles.predict("text").alias("prediction"))
        .select("doc_id", "held_out", "prediction.*")
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(Catalog(spark, data_dir)["pages"])


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their word bigrams, and keep the first of each group."""
    return find_near_duplicates(
        Catalog(spark, data_dir)["documents"], MinHash(shingle_words=2)
    )


def group_edited_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose edit distance is at most 10% of the longer document's length."""
    return fingerprints.find_edit_duplicates(Catalog(spark, data_dir)["documents"])


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into training sequences, replacing each piece's token ids with a checksum."""
    docs = Catalog(spark, data_dir)["documents"]
    return packing_index(docs, tokenizer_file or default_tokenizer())


def packing_index(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, without shuffling token ids."""
    pieces = tokenize_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words to take from each document for a 1.5-epoch data mixture."""
    return mixing.plan_mix(Catalog(spark, data_dir)["documents"], MIXTURE)


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's PII spans, with counts and a digest of the base spans."""
    docs = Catalog(spark, data_dir)["documents"]
    detections = pii.find_personal_data(docs, pii.fit_synthetic_span_model(docs))
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    return detections.selectExpr(
        "*", "filter(spans, s -> s.is_base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({spans_template.format('base')}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a top-5 inner product search for every 50th embedding, quantized to 8 fractional bits."""
    embeddings = Catalog(spark, data_dir)["embeddings"]
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on four of five folds of the labels."""
    tables = Catalog(spark, data_dir)
    held_out = _in_holdout_fold(0, of=5)
    model = fit_quality_model(tables["documents"], tables["labels"].filter(~held_out))
    return (
        repartition_across_cores(tables["documents"])
        .select("doc_id", held_out, model.score("text").alias("score"))
        .withColumn("predicted", (col("score") >= QUALITY_THRESHOLD).cast("int"))
    )


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources and the top 50 characteristic terms."""
    config = AuditConfig(min_documents=30, smoothing=5, scale=10**9, top_terms=50)
    return audit_sources(Catalog(spark, data_dir)["documents"], config)


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    tables = Catalog(spark, data_dir)
    contamination = find_contamination(
        tables["documents"], tables["benchmark"], WinnowingConfig(window_words=10)
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to 8 fractional bits, encode each in 16 bytes, and sum the error by label.

    Embeddings that are null or have a null or non-finite component are dropped. Null labels are
    treated as a single group.
    """
    embeddings = Catalog(spark, data_dir)["embeddings"]
    # Wrap the label in a struct for a null-safe join key: structs of nulls compare equal.
    label = struct("label").alias("label")
    vectors = embeddings.select(
        "vec_id", label, quantize("embedding", 256).alias("vector")
    )
    compressed = compress_vectors(vectors, parts=16, entries=64, rounds=2)
    label_errors = materialize(
        compressed.rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    digest = sha256(
        ",".join(map(str, compressed.codebooks.ravel())).encode()
    ).hexdigest()
    return lookup_join(compressed.rows, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def _in_holdout_fold(fold_index: int, of: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are not held out."""
    return fold("doc_id", of).eqNullSafe(fold_index).alias("held_out")
