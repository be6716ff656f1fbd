"""A few made-up documents that the tests of the corpus operators share."""

import random

import pytest

WORDS = {
    "en": "the of and to in that is was for with on are this from which there would their about other".split(),
    "de": "der die und das nicht ist ein eine mit für auf werden auch sich dem über schön größer haben wurde".split(),
    "fr": "le la et les des une dans pour qui est pas sur avec être même après où très leur cette".split(),
}
DOCS = "doc_id long, text string, lang string, source string, extra int"


def prose(lang: str, words: int, dice: random.Random) -> str:
    return " ".join(dice.choice(WORDS[lang]) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="session")
def documents(spark):
    """Prose in three languages, and odd rows: NULL, empty, blank, one word, one very long text, copies."""
    dice = random.Random(4)
    rows = [(k, prose(lang, dice.randint(20, 80), dice), lang, f"s{k % 4}", k) for k in range(240) for lang in [("en", "de", "fr")[k % 3]]]
    rows += [
        (1000, None, None, None, None), (1001, "", "en", "s1", 1), (1002, " \t\n ", "en", None, 1), (1003, "12 345 !", None, "s1", 1),
        (1004, "Word", "en", "s1", 1), (1005, prose("en", 300_000, dice), "en", "s2", 1),
        (1006, rows[0][1], "en", "s1", 1), (1007, rows[0][1].upper(), "en", "s1", 1),
    ]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCS)
