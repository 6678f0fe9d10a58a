"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import CORPUS_TABLES
from shelfwise.session import create_local_frame

# Stopwords and syllables for generating synthetic text that resembles each language.
LANGUAGE_PROFILES = {
    "en": (
        "the of and to a in that is",
        "th er in an re on at en nd ti es or ing ly wh sh",
    ),
    "de": (
        "der die und in den von zu das",
        "en er ch ein ie sch ung ge ver ü ä ö ß tz keit",
    ),
    "nl": (
        "de het een van en in dat zijn",
        "en er ch ij oe sch ing ge ver aa oo ui ee heid",
    ),
    "fr": (
        "de la le et les des en un",
        "é è ou ai en le re eau oi que ment tion ç eux",
    ),
    "ko": ("그 이 수 것 등 및", "가 나 다 라 마 바 사 아 자 차 카 타 는 을"),
}
# Names that collide with the operators' temporary or output columns, and some that need escaping.
CLASHING_NAMES = (
    *(
        "doc",
        "tag",
        "value",
        "result",
        "label",
        "place",
        "words",
        "lines",
        "rest",
        "node",
        "tie",
    ),
    *(
        "steps",
        "cluster",
        "size",
        "suspects",
        "carried_0",
        "carried_3",
        "_bucket",
        "lane",
        "a.b",
    ),
    *(
        "tick`tock",
        "N_WORDS",
        "n_tokens",
        "shard",
        "kept",
        "license",
        "lang_pred",
        "component_id",
    ),
)


def make_prose(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate one line of synthetic sentences, deterministic for a given seed."""
    rng = random.Random(str(seed))
    stopwords, syllables = (part.split() for part in LANGUAGE_PROFILES[lang])
    words = [
        (
            rng.choice(stopwords)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


def make_lines(seed: object, n_lines: int, n_words: int = 8) -> list[str]:
    return [make_prose((seed, index), n_words) for index in range(n_lines)]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "12 345 ... !?",
    "x",
    "ÉTÉ été İstanbul ǅ straße 😀    \x1f \x85 zero\x00byte <|endoftext|> it's",
    "the " * 300,
    "same line\r\nsame line\r\n\n\nsame line\n",
    "가나다 " * 40,
]
LONG_TEXT = "\n".join(make_lines("long", 3_000, 60))
EDGE_CASE_ITEMS = [
    (1, make_prose("leak", 14)),
    (2, None),
    (None, make_prose("unnamed", 12)),
    (3, ""),
]
EDGE_CASE_ROWS = [
    *(
        (n, make_prose(n, 80, lang), lang, "web", 0)
        for n, lang in enumerate(["en", "de", "fr"] * 12)
    ),
    *((100 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(200, make_prose("twice", 30), "en", "web", 1)] * 2,
    *((201, make_prose(("one id", n), 30), "en", None, 1) for n in range(2)),
    *((None, make_prose(("no id", n % 2), 30), "en", "web", None) for n in range(3)),
    (
        202,
        f"{make_prose('before', 20)} {make_prose('leak', 14).upper()}",
        "en",
        "web",
        1,
    ),
    (203, LONG_TEXT, "en", "books", len(LONG_TEXT)),
    (None, None, None, None, None),
]


def texts_frame(spark: SparkSession, texts: list) -> DataFrame:
    """Create a DataFrame of texts, using each list index as the ``doc_id``."""
    return create_local_frame(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted_docs(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def write(directory: Path, documents: list[tuple], benchmark: list[tuple]) -> str:
    labels = [
        (row[0], n % 2 if n % 7 else None, None) for n, row in enumerate(documents)
    ]
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    for name, rows in {
        "documents": documents,
        "benchmark": benchmark,
        "labels": labels,
    }.items():
        fields = [field.split() for field in CORPUS_TABLES[name].split(",")]
        array = pa.array(
            rows, pa.struct([(column, types[dtype]) for column, dtype in fields])
        )
        pq.write_table(pa.Table.from_struct_array(array), directory / f"{name}.parquet")
    return str(directory)
