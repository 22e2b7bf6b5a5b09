"""Jobs that run each corpus operator with production settings on the `documents` table at a given location."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from optledger.llm import bpe
from optledger.llm.documents import read_documents, row_key, text_or_empty
from optledger.llm.exact_dedup import find_duplicate_groups, lower_ascii
from optledger.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from optledger.llm.packing import pack_sequences
from optledger.llm.pii.replace import replace_personal_data
from optledger.llm.quality import evaluate_quality
from optledger.llm.secret_scan import DETECTORS, EXAMPLE, LIVE, find_secrets
from optledger.llm.shards import write_shards
from optledger.llm.token_counts import count_tokens
from optledger.llm.toxicity import fit_toxicity
from optledger.llm.vocabulary import Vocabulary, get_tokenizer_path
from optledger.operators.keyed import join_lookup
from optledger.storage.scratch import resolve_output_dir, scratch_scope

log = logging.getLogger(__name__)

TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 0
CONTEXT_WINDOW = 2048
TOXICITY_THRESHOLD = 0.3
# The config key contains "secret", so Spark redacts its value in logs.
SURROGATE_KEY_SETTING = "spark.optledger.llm.surrogateSecret"
_DEMO_KEY = "for trials only"


def training_shards(
    spark: SparkSession,
    location: str,
    output_dir: str | None = None,
    key: str = "epoch-0",
) -> DataFrame:
    """Write the corpus to `output_dir` as shuffled binary training shards and return one index row per sequence."""
    documents = read_documents(spark, location)
    with scratch_scope():
        packed = pack_sequences(
            documents,
            _load_vocabulary(spark),
            sequence_length=SEQUENCE_LENGTH,
            end_id=EOS_TOKEN_ID,
            id_bytes=2,
        )
        return write_shards(packed, resolve_output_dir(spark, output_dir), key)


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        read_documents(spark, location), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_WINDOW)


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each chunk's boundaries, 32-bit token `ids` and their checksum."""
    chunks = pack_sequences(
        documents,
        _load_vocabulary(documents.sparkSession),
        sequence_length=SEQUENCE_LENGTH,
        end_id=EOS_TOKEN_ID,
    ).pieces
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_plan(spark: SparkSession, location: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return packed_pieces(read_documents(spark, location)).drop("ids")


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each document with its duplicate group's retained ID and size, plus a digest for comparing corpora."""
    documents = read_documents(spark, location)
    digests = documents.select(
        row_key(), sha2(lower_ascii(text_or_empty()), 256).alias("text_sha256")
    ).distinct()
    return join_lookup(find_duplicate_groups(documents), digests, ["row_key"]).drop(
        "row_key"
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% `held_out` split."""
    documents = read_documents(spark, location)
    labels = spark.read.parquet(f"{location}/labels.parquet")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    scores = fit_toxicity(documents, labels.filter(~held_out)).score(documents)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% Jaccard threshold on four-word shingles."""
    config = SimilarityConfig(shingle_words=4, percent=85)
    return find_near_duplicate_groups(read_documents(spark, location), config).drop(
        "row_key"
    )


def bpe_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Encode and decode each document, returning digests to verify tokenizer parity and a lossless round trip."""
    return bpe.encode(
        read_documents(spark, location), _load_vocabulary(spark), and_decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's counts, distances from its language profile, and whether it is suitable for training."""
    return evaluate_quality(read_documents(spark, location)).drop("row_key", "lang")


def pseudonymized_documents(spark: SparkSession, location: str) -> DataFrame:
    """Replace the PII in each document with surrogate values.

    The key is read from `spark.optledger.llm.surrogateSecret`. If unset, a publicly known demo key is used,
    which is only safe for testing: anyone with the key can check guesses of the original values.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY)
    if key == _DEMO_KEY:
        log.warning(
            "set %s before sharing pseudonymized documents", SURROGATE_KEY_SETTING
        )
    pseudonymized = replace_personal_data(
        read_documents(spark, location).select("doc_id", "text"), key.encode()
    )
    n_replaced = size("surrogates").cast("long")
    spans = _format_spans(col("surrogates"))
    return pseudonymized.select(
        "doc_id", "text", n_replaced.alias("n_replaced"), spans.alias("spans")
    )


def secret_findings(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's credential spans, with counts of likely live secrets and widely copied examples."""
    documents = read_documents(spark, location)
    span = struct("start", "rank", "end", "kind", "base", "verdict")
    findings = (
        find_secrets(documents)
        .groupBy("row_key")
        .agg(sort_array(collect_list(span)).alias("found"))
    )
    spans = coalesce("found", array())

    def count_findings(field: str, value: str) -> Column:
        return (
            size(F.filter(spans, lambda finding: finding[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    return join_lookup(documents.select(row_key()), findings, ["row_key"]).select(
        "row_key.doc_id",
        *(
            count_findings("kind", detector.kind)
            for detector in DETECTORS
            if detector.base
        ),
        sha2(
            _format_spans(F.filter(spans, lambda finding: finding["base"])), 256
        ).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
        *(count_findings("verdict", verdict) for verdict in (LIVE, EXAMPLE)),
    )


def _load_vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary.load(spark, get_tokenizer_path(TRAINING_TOKENIZER))


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )
