"""Small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from optledger.model import TEXT, LONG, shape
from tests.samples import make_df

DOCUMENT_SCHEMA = shape(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)

_FUNCTION_WORDS = "the the the of of and and to a in is that it for".split()
_SYLLABLES = "ba re mi lo tun ger sha pel nor vis ta kem".split()
_CONFLICTING_COLUMNS = """
    row row_key row_id ids words word size name level position block bucket digest group kept keep_id score terms toxic
    kind start end spans mentions gaps tail part length offset n_tokens _rank _other_row_key
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate text that mixes pseudowords with English function words, with a few sentences per line."""
    rng, words = Random(seed), []
    for i in range(n_words):
        word = (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        words.append(
            (word.title() if i % 12 == 0 else word)
            + {11: ". ", 23: ", ", 35: ".\n"}.get(i % 36, " ")
        )
    return "".join(words).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of `doc_id`, `text` and, optionally, `lang` and `source`."""
    defaults = {"lang": "en", "source": "web"}
    records = (
        defaults
        | dict(zip(DOCUMENT_SCHEMA.names, row))
        | {"n_chars": len(row[1] or "")}
        for row in rows
    )
    return make_df(spark, DOCUMENT_SCHEMA, *records)


def with_conflicting_columns(documents_df: DataFrame) -> DataFrame:
    return documents_df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("clash")))


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, ""),
    (3, " \t\n\x0b\r "),
    (4, "word"),
    (5, generate_text(1, 60)),
    (5, generate_text(1, 60)),
    (6, generate_text(1, 60).upper()),
    (7, generate_text(2, 80)),
    (7, generate_text(3, 80)),
    (None, generate_text(4, 40), None),
    (None, generate_text(2, 80)),
    (8, "Ärger  im Büro   x\n\n\n漢字 かな 🙂🙂 it's 1,024 é ΣΟΦΟΣ\x00\x1c \x85 "),
    (9, "ärger  im Büro   x\n\n\n漢字 かな 🙂🙂 it's 1,024 é ΣΟΦΟΣ\x00\x1c \x85 "),
    (10, "a\n\n<|endoftext|>  b <|startoftext|>c<|endoftext|"),
    (11, generate_text(5, 30_000)),
    (12, "x" * 20_000),
    (13, "again " * 3000),
    (-(2**63), " leading and trailing "),
    (2**63 - 1, "Word"),
]
