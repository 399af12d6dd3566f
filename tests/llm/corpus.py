"""Small synthetic test corpora, with text generated from random syllables."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka ko ku ta to tu na no nu ma mo mu".split(),
    "bb": "ber sch ich ung lie ver ein gen ach eit ör zü".split(),
    "cc": "да не то по ко ли ре ма ст ов ый ть".split(),
}

# Edge-case texts that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    "\0",
    "😀   é́ 汉字",
    "a" * 70_000,
    "ab " * 40_000,
]


def table(spark, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples, filling missing trailing columns with null."""
    schema = StructType.fromDDL(ddl)
    return make_df(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def make_labels_df(spark, labels: Iterable[tuple[int, int]]) -> DataFrame:
    return table(spark, "doc_id long, label int", labels)


def words(random: Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4)))
        for _ in range(count)
    ]


def prose(random: Random, count: int, lang: str = "aa") -> str:
    sentences, remaining = [], count
    while remaining:
        length = min(remaining, random.randint(4, 16))
        sentences.append(" ".join(words(random, length, lang)).capitalize() + ".")
        remaining -= length
    return "".join(sentence + random.choice("   \n") for sentence in sentences).strip()


def junk(random: Random, count: int) -> str:
    add_noise = random.choice(
        [
            lambda word: f"{word}###",
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} |",
        ]
    )
    return " ".join(map(add_noise, words(random, count)))
