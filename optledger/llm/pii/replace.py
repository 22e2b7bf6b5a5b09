"""Replace PII with surrogates consistently across a corpus.

Surrogates are assigned in a single mapping table of distinct entities, so an entity has the same
surrogate in every document and spelling (coreference). A candidate that collides with another
entity's surrogate or with a real value in the corpus is rejected and regenerated (distinctness).
Only texts that match the PII prefilter are sent to Python UDFs or shuffled.
"""

from collections.abc import Iterator, Mapping
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from optledger.llm.pii.mentions import (
    GIVEN_NAME,
    MentionFinder,
    build_prefilter_pattern,
)
from optledger.llm.pii.names import GIVEN_NAMES
from optledger.llm.pii.surrogates import SurrogateGenerator, match_mention_format
from optledger.llm.stages import materialize, materialize_result
from optledger.operators.frames import union_all
from optledger.operators.keyed import first_per_key, lacking_keys, join_lookup

_ENTITY_KEY = ["kind", "entity"]
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]


def replace_personal_data(
    documents: DataFrame, key: bytes, given_names: Mapping[str, str] = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in `text` with surrogates and record their `start`, `end` and `kind` in `surrogates`.

    Covers email and IPv4 addresses, phone, card, bank account and social security numbers,
    credentials, and person names that start with a title or with one of `given_names`, which maps
    names to genders. Spans are code point offsets into the new text, end exclusive. All rows and
    columns are preserved, except that an existing `surrogates` column is overwritten. Null texts
    and texts without PII are unchanged.

    The result is deterministic for a given key and corpus. No mapping from real values to their
    surrogates persists after the call.
    """
    rows = documents.select(struct("*").alias("row"))
    may_contain_pii = coalesce(
        col("row.text").rlike(build_prefilter_pattern(given_names)), lit(False)
    )
    replaced = materialize_result(
        documents.sparkSession,
        lambda: _replace_mentions(rows.filter(may_contain_pii), key, given_names),
    )
    unchanged = rows.filter(~may_contain_pii).withColumn(
        "spans", array().cast(_SPANS_TYPE)
    )
    row_with_spans = col("row").withField("surrogates", col("spans"))
    return (
        unchanged.unionByName(replaced)
        .select(row_with_spans.alias("row"))
        .select("row.*")
    )


def assign_surrogates(
    mentions: DataFrame, key: bytes, given_names: Mapping[str, str] = GIVEN_NAMES
) -> DataFrame:
    """Assign each distinct (`kind`, `entity`) in `mentions` a `surrogate` that is unique within its kind.

    Names in `given_names` are permuted among themselves; no other surrogate is a real value in the corpus.
    """
    generator = SurrogateGenerator(key, given_names)
    collision_key = ["kind", "surrogate"]
    pending, n_pending, _ = materialize(
        mentions.groupBy(*_ENTITY_KEY).agg(F.min("gender").alias("gender"))
    )
    is_known_name = (col("kind") == GIVEN_NAME) & col("entity").isin(
        [name.lower() for name in given_names]
    )
    real_values = pending.filter(~is_known_name).select(
        *_ENTITY_KEY, col("entity").alias("surrogate")
    )
    assignments: list[DataFrame] = []
    for attempt in count():
        candidates = pending.select(
            *_ENTITY_KEY, _propose_surrogate(generator, attempt).alias("surrogate")
        )
        available = lacking_keys(
            candidates, union_all([real_values, *assignments]), collision_key
        )
        accepted, n_accepted, _ = materialize(
            first_per_key(available, collision_key, [col("entity")])
        )
        assignments.append(accepted)
        if n_accepted == n_pending:
            return union_all(assignments)
        pending, n_pending, _ = materialize(
            lacking_keys(pending, accepted, _ENTITY_KEY)
        )


def _replace_mentions(
    rows: DataFrame, key: bytes, given_names: Mapping[str, str]
) -> DataFrame:
    with_mentions = rows.withColumn("mentions", _find_mentions(given_names))
    with_mentions = materialize(
        with_mentions.withColumn("row_id", monotonically_increasing_id())
    ).rows
    mentions = with_mentions.select("row_id", inline("mentions"))
    edit = struct("start", "end", *_ENTITY_KEY, "surrogate")
    with_surrogates = join_lookup(
        mentions, assign_surrogates(mentions, key, given_names), _ENTITY_KEY
    )
    edits = with_surrogates.groupBy("row_id").agg(
        sort_array(collect_list(edit)).alias("edits")
    )
    edited = with_mentions.join(edits, "row_id", "left").select(
        "row", _edited_text_column().alias("new")
    )
    return edited.select(
        col("row").withField("text", col("new.text")).alias("row"), "new.spans"
    )


def _find_mentions(given_names: Mapping[str, str]) -> Column:
    arrow_type = pa.list_(
        pa.struct([*_SPAN_FIELDS, ("entity", pa.string()), ("gender", pa.string())])
    )

    @arrow_udf(
        "array<struct<start: int, end: int, kind: string, entity: string, gender: string>>"
    )
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = MentionFinder(given_names)
        for texts in batches:
            yield pa.array(
                [finder.find(text) for text in texts.to_pylist()], arrow_type
            )

    return find("row.text")


def _propose_surrogate(generator: SurrogateGenerator, attempt: int) -> Column:
    @arrow_udf("string")
    def propose(kinds: pa.Array, entities: pa.Array, genders: pa.Array) -> pa.Array:
        entity_rows = zip(kinds.to_pylist(), entities.to_pylist(), genders.to_pylist())
        return pa.array(
            [generator.propose(*row, attempt) for row in entity_rows], pa.string()
        )

    return propose(*_ENTITY_KEY, "gender")


def _edited_text_column() -> Column:
    arrow_type = pa.struct(
        [("text", pa.string()), ("spans", pa.list_(pa.struct(_SPAN_FIELDS)))]
    )

    @arrow_udf(f"struct<text: string, spans: {_SPANS_TYPE}>")
    def edit_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
        return pa.array(
            [
                _apply_edits(text, row_edits or [])
                for text, row_edits in zip(texts.to_pylist(), edits.to_pylist())
            ],
            arrow_type,
        )

    return edit_texts("row.text", "edits")


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, cursor, offset_shift = [], [], 0, 0
    for edit in edits:
        start = edit["start"]
        end = edit["end"]
        kind = edit["kind"]
        surrogate = match_mention_format(
            text[start:end], kind, edit["entity"], edit["surrogate"]
        )
        parts += [text[cursor:start], surrogate]
        spans.append(
            (start + offset_shift, start + offset_shift + len(surrogate), kind)
        )
        cursor = end
        offset_shift = offset_shift + len(surrogate) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
