"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last preserve the document schema, including extra columns of any name. Every stage processes
texts of any length without truncation and returns an empty result for empty input.

Stages that pass texts to Python lower the session's Arrow batch size limit, unless the caller has
set one. The limit stays set because their results are evaluated lazily; :func:`run` unsets it.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termloom import Catalog, build_session
from termloom.llm import jobs
from termloom.llm.minhash import MinHash, drop_near_duplicates
from termloom.llm.mixing import mix_documents
from termloom.llm.packing import pack_documents
from termloom.llm.pii import fit_synthetic_span_model, redact_personal_data
from termloom.llm.quality import fit_quality_model
from termloom.sources.scratch import apply_sequentially

# The executor and its Python worker hold several off-heap copies of a batch, and Spark's default
# allows 64 MB of text per copy. A text larger than the limit is still sent in full.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Null text is scored as empty. The score depends only on the text, so duplicate rows and rows
    with a null id get no special treatment. Documents scoring exactly the threshold are kept.
    """
    _set_default_batch_limit(spark)
    model = fit_quality_model(docs, Catalog(spark, sf_dir)["labels"])
    return model.keep_good(docs, jobs.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates sharing 80% of their five-word shingles.

    The document with the smallest id is kept, and duplicate rows are reduced to one. Texts that
    are null or have no words are never grouped and are kept.
    """
    _set_default_batch_limit(spark)
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders that identify its type.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty
    texts are unchanged.
    """
    return redact_personal_data(docs, fit_synthetic_span_model(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id.

    Null counts as a separate source. Texts without words are included in full epochs only.
    Duplicate rows and rows with a null id are sampled individually.
    """
    return mix_documents(docs, jobs.MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, including duplicates, to a sequence along with its token ids.

    Null or empty text yields only the end token. Rows with a null id are packed like any other.
    """
    _set_default_batch_limit(spark)
    return pack_documents(
        docs, jobs.default_tokenizer(), jobs.SEQUENCE_TOKENS, jobs.END_ID
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result stays on disk until the next is written."""
    docs = Catalog(spark, sf_dir)["documents"]
    original_limit = spark.conf.get(_BATCH_LIMIT, None)
    try:
        return apply_sequentially(
            docs, *(partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
        )
    finally:
        if original_limit is None:
            spark.conf.unset(_BATCH_LIMIT)


def _set_default_batch_limit(spark: SparkSession) -> None:
    spark.conf.set(_BATCH_LIMIT, spark.conf.get(_BATCH_LIMIT, _BATCH_BYTES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
