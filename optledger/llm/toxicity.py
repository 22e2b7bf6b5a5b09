"""Score toxicity with a factorization machine over hashed terms.

A linear model weights each word independently, so it flags every text that mentions a group. A
factorization machine also learns pairwise interactions, such as an insult occurring with a group's
name. Terms include both words and their stems, so the model recognizes forms of an insult that are
absent from the training data. Scores depend only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    lit,
    try_divide,
    when,
    xxhash64,
)

from optledger.llm.arrays import split_batches_by_bytes, get_list_offsets
from optledger.llm.documents import select_id_and_text
from optledger.llm.factorization import FactorizationMachine
from optledger.llm.stages import materialize
from optledger.llm.terms import extract_hashed_terms
from optledger.operators.keyed import first_per_key
from optledger.storage.scratch import scratch_scope

_BATCH_BYTES = 2 << 20
_ROWS_PER_MATRIX = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for model training.

    Training uses at most `max_rows` labelled documents, sampled by a hash of their id. The vocabulary
    holds the `telling_terms` terms most strongly associated with a label, plus the `context_terms` most
    frequent other terms, which may matter only in interactions. The feature matrix collected to the
    driver is therefore at most `max_rows` times the vocabulary size, in bits.
    """

    max_rows: int = 50_000
    telling_terms: int = 1536
    context_terms: int = 512
    rank: int = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hashed `terms` and the factorization `machine` that uses them as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for each row. A null or empty text is scored as having no terms."""
        terms, machine = self.terms, self.machine

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, features in _with_features(_with_terms(batches), terms):
                scores = machine.probabilities(features.astype(np.float32))
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return select_id_and_text(documents).mapInArrow(
            score_batches, "doc_id long, score double"
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Null ids and labels are ignored, and only one text is kept per id. Duplicate texts count once and
    are treated as toxic if any copy is labelled toxic. Without labels, every text scores 0.1.
    """
    doc_labels_df = (
        labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).dropna()
    )
    sample_df = doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_rows
    )
    labelled_df = (
        select_id_and_text(documents)
        .join(broadcast(sample_df), "doc_id")
        .withColumn("text_hash", xxhash64("text"))
    )
    labelled_df = first_per_key(labelled_df, ["doc_id"], [col("text_hash")])
    deduplicated_df = first_per_key(labelled_df, ["text_hash"], [desc("toxic")]).select(
        "text_hash", "toxic", "text"
    )
    hashed_df = deduplicated_df.mapInArrow(
        _with_terms, "text_hash long, toxic int, terms array<int>"
    )
    hashed_df = hashed_df.withColumn("terms", array_distinct("terms"))

    with scratch_scope():
        examples_df, n_rows, metrics = materialize(hashed_df, toxic=F.sum("toxic"))
        vocabulary = _select_terms(examples_df, n_rows, metrics["toxic"] or 0, config)
        terms = vocabulary["term"].to_numpy()
        features, targets = _collect_features(examples_df, terms)

    # A term's gradient noise is about the square root of its count. Context terms must clearly exceed that noise.
    noise = np.sqrt(vocabulary["texts"].to_numpy())
    is_predictive = vocabulary["telling"].to_numpy()
    weight_penalties = np.where(is_predictive, 0.01, 1.0) * noise
    factor_penalties = np.where(is_predictive, 0.5, 2.0) * noise
    return ToxicityModel(
        terms,
        FactorizationMachine.fit(
            features, targets, weight_penalties, factor_penalties, config.rank
        ),
    )


def _with_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        yield batch.drop_columns("text").append_column(
            "terms", extract_hashed_terms(batch["text"])
        )


def _select_terms(
    examples_df: DataFrame, n_rows: int, n_toxic: int, config: TrainingConfig
) -> pa.Table:
    """Return each selected `term`, its document frequency (`texts`) and whether it predicts the label (`telling`)."""
    occurrences_df = examples_df.select("toxic", explode("terms").alias("term"))
    counts_df = occurrences_df.groupBy("term").agg(
        F.count("*").alias("texts"), F.sum("toxic").alias("toxic")
    )
    doc_count = col("texts")
    toxic_count = col("toxic")
    split_log_likelihood = _log_likelihood(toxic_count, doc_count) + _log_likelihood(
        n_toxic - toxic_count, n_rows - doc_count
    )
    g_statistic = 2 * (
        split_log_likelihood - _log_likelihood(lit(n_toxic), lit(n_rows))
    )
    scored_df = materialize(
        counts_df.filter(doc_count > 1).withColumn("evidence", g_statistic)
    ).rows
    scored_df = scored_df.withColumn(
        "telling", col("evidence") >= _g_statistic_threshold(n_rows)
    )
    predictive_df = (
        scored_df.filter("telling")
        .orderBy(desc("evidence"), "term")
        .limit(config.telling_terms)
    )
    context_df = (
        scored_df.filter("NOT telling")
        .orderBy(desc("texts"), "term")
        .limit(config.context_terms)
    )
    return predictive_df.unionByName(context_df).toArrow().sort_by("term")


def _g_statistic_threshold(n_rows: int) -> float:
    """Return the minimum G statistic for a predictive term. It grows with `n_rows`, as do spurious associations."""
    return 2 * log(max(n_rows, 1000) / 12)


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of `successes` in `trials` at the observed success rate."""
    outcomes = (successes, trials - successes)
    return sum(
        when(count > 0, count * F.log(try_divide(count, trials))).otherwise(0.0)
        for count in outcomes
    )


def _collect_features(
    examples_df: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect bit-packed features and their labels to the driver, in an order independent of partitioning."""

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, features in _with_features(batches, terms):
            bits = pa.array(
                [row.tobytes() for row in np.packbits(features, axis=1)], pa.binary()
            )
            yield batch.drop_columns("terms").append_column("bits", bits)

    table = (
        examples_df.mapInArrow(pack_features, "text_hash long, toxic int, bits binary")
        .toArrow()
        .sort_by("text_hash")
    )
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8)
    return bits.reshape(len(table), -(-len(terms) // 8)), table["toxic"].to_numpy()


def _with_features(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches, each with a boolean matrix indicating which of `terms` each row contains."""
    vocabulary = pa.array(terms, pa.int32())
    for input_batch in batches:
        for start in range(0, len(input_batch), _ROWS_PER_MATRIX):
            batch = input_batch.slice(start, _ROWS_PER_MATRIX)
            columns = (
                pc.index_in(batch["terms"].flatten(), vocabulary)
                .fill_null(-1)
                .to_numpy()
            )
            matches = np.flatnonzero(columns >= 0)
            features = np.zeros((len(batch), len(terms)), bool)
            features[
                np.searchsorted(get_list_offsets(batch["terms"]), matches, side="right")
                - 1,
                columns[matches],
            ] = True
            yield batch, features
