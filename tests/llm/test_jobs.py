"""Tests for the built-in corpus jobs and the pipeline. All texts and credentials are synthetic."""

import zlib
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from optledger.llm import jobs, jobs_sql
from tests.compare import assert_matches_sql, parametrize_jobs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import values

HEX = "9f8a6c1e0b7d4325" * 2


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture
def stored(spark, tmp_path):
    """Provide a function that writes rows to the `documents` table and returns the dataset location."""

    def write_documents(rows: list[tuple]) -> str:
        with_conflicting_columns(make_corpus(spark, rows)).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        return str(tmp_path)

    return write_documents


@parametrize_jobs(
    {
        jobs.exact_duplicates: jobs_sql.COPY_GROUPS,
        jobs.near_duplicates: jobs_sql.NEAR_DUPLICATE_GROUPS,
    }
)
def test_job_matches_reference_sql(spark, job, statement, sample):
    assert_matches_sql(job(spark, sample), statement, sample)


def test_job_digests_match_recomputed_values(spark, stored, ids_of):
    text = f"é token={HEX}"
    location = stored([(1, text), (2, None)])
    ids = ids_of(text)
    spans = "assign:2:40,hex:8:40"
    assert values(
        jobs.bpe_round_trip(spark, location), "n_tokens", "ids_sha256", "decoded_sha256"
    ) == [
        (0, digest(""), digest("")),
        (len(ids), digest(",".join(map(str, ids))), digest(text)),
    ]
    checksums = [(1, zlib.crc32(np.array([*ids, 0], "<u4"))), (2, zlib.crc32(bytes(4)))]
    assert (
        values(jobs.packing_plan(spark, location), "doc_id", "ids_crc32") == checksums
    )
    assert values(jobs.training_shards(spark, location), "slot", "n_tokens") == [
        (0, len(ids) + 2)
    ]
    assert values(jobs.token_counts(spark, location), "n_bytes", "over_limit") == [
        (0, False),
        (41, False),
    ]
    assert values(jobs.pseudonymized_documents(spark, location), "spans") == [
        "",
        "credential:8:40",
    ]
    assert sorted(map(tuple, jobs.secret_findings(spark, location).collect())) == [
        (1, 1, 0, 1, digest(spans), spans, 2, 0),
        (2, 0, 0, 0, digest(""), "", 0, 0),
    ]


def test_pipeline_applies_every_stage(spark, stored, tokenizer):
    clean_docs = {100 + seed: generate_text(100 + seed, 100) for seed in range(30)}
    dirty_docs = {
        200: clean_docs[100].replace(" ", " | "),
        201: clean_docs[101].lower(),
        202: f"{clean_docs[102]} one more",
        203: f"{generate_text(203, 200)} token={HEX}",
    }
    short_rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 30]
    pieces_df = corpus_pipeline.run(
        spark,
        stored(
            [
                *clean_docs.items(),
                (103, clean_docs[103]),
                *dirty_docs.items(),
                *short_rows,
            ]
        ),
    )

    ids_by_doc: dict[int, list[int]] = {}
    for piece in pieces_df.orderBy("doc_id", "start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    del clean_docs[101]
    expected = clean_docs | {
        201: dirty_docs[201],
        203: dirty_docs[203].replace(HEX, "[SECRET]"),
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == expected


def test_pipeline_handles_empty_corpus(spark, stored):
    assert corpus_pipeline.run(spark, stored([])).count() == 0
