"""Sample documents for the tests. All text, including the low-quality text, is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from sharetrail.runtime import create_small_dataframe

SYLLABLES = {
    "aa": "ka lo mi na pu ta ro si ve ku la mo ni pa tu".split(),
    "bb": "sch ein ung ber tz ach lich über gen stra heit wür zu".split(),
    "cc": "ра но ми ста вет ко ли жу да при ны хо".split(),
}
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate a single line of random words in a synthetic language."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` tuples. The last two fields default to null."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_small_dataframe(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders document IDs with nulls first."""
    return doc_id is not None, doc_id or 0


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "aa", "web"),
    (1, generate_text(1, 60), "aa", "web"),
    (2, generate_text(1, 60).upper(), None, "web"),
    (3, None, "aa", None),
    (4, "", "bb", "empty"),
    (5, " \t\r\n\v\f\n", None, None),
    (None, generate_text(2, 80, "bb"), "bb", "books"),
    (-(2**63), "kalomi", "aa", "Web"),
    (2**63 - 1, "napu Taro", "aa", "éditions"),
    (6, "\n".join(generate_text(line, 400) for line in range(100, 200)), "aa", "books"),
    (
        7,
        generate_text(3, 70, "cc") + "\n\n" + generate_text(4, 50, "cc") + "\r\n",
        "cc",
        None,
    ),
    (
        8,
        "É é İ, ΟΔΟΣ. é  x　 y\u0085 \x00\x1f 🌼🌼 it's  <|endoftext|> </s> ▁ 12,5. <s>",
        "aa",
        "web",
    ),
    (9, "12345 67 #*$ %&| <> ?!", "bb", "web"),
    (10, generate_text(5, 90, "bb"), "bb", "books"),
]
