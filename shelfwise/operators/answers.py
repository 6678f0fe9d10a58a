"""Cleaning and scoring of survey answers, using only row-wise Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import is_finite
from shelfwise.functions.text import contains_any, is_one_of, lookup_value
from shelfwise.vocabulary import (
    MAKEUP_KEYWORDS,
    RESPONSE_SCORES,
    SKIN_TYPE_LETTERS,
    TOPIC_KEYWORDS,
)

QUESTION_COL = "review_detailquestion"
KNOWN_RESPONSES = (*RESPONSE_SCORES, *SKIN_TYPE_LETTERS)
SKIN_TYPE_NUMBERS = {
    response: index for index, response in enumerate(SKIN_TYPE_LETTERS)
}


def has_percent() -> Column:
    """Check that ``response_percent`` is finite and non-zero; zero is treated as missing."""
    return is_finite("response_percent") & F.expr("response_percent <> 0")


def has_known_response() -> Column:
    """Check that the response exactly matches a vocabulary entry."""
    return is_one_of("response", KNOWN_RESPONSES)


def is_makeup_question() -> Column:
    """Check whether the question is about make-up products; null if the question is null."""
    return contains_any(QUESTION_COL, MAKEUP_KEYWORDS.values())


def answered_topic() -> Column:
    """Return the question's topic if the response type matches it, otherwise null."""
    is_skin_type = is_one_of("response", SKIN_TYPE_LETTERS)
    is_graded = ~is_skin_type
    topic = F.when(F.isnull(QUESTION_COL), None)
    for name, keyword in TOPIC_KEYWORDS.items():
        type_matches = is_skin_type if name == "skin_type" else is_graded
        topic = topic.when(
            contains_any(QUESTION_COL, [keyword]), F.when(type_matches, name)
        )
    return topic


def is_valid_answer() -> Column:
    """Check that the row has a percentage, a known response and a skincare question."""
    return has_percent() & has_known_response() & ~is_makeup_question()


def score_answers(answers: DataFrame) -> DataFrame:
    """Return valid answers, each with either a ``score`` and weighted ``rate`` or a ``skin_type``."""
    recoded = answers.filter(is_valid_answer()).withColumns(
        {
            "score": lookup_value("response", RESPONSE_SCORES),
            "skin_type": lookup_value("response", SKIN_TYPE_LETTERS),
        }
    )
    return recoded.withColumn("rate", F.col("score") * F.col("response_percent"))


def with_topic_values(answers: DataFrame) -> DataFrame:
    """Add ``topic`` and ``value`` to every row; ``topic`` is null for invalid answers.

    The value is score times percent, or the skin type's index, which sorts like its letter code.
    """
    rate = lookup_value("response", RESPONSE_SCORES) * F.col("response_percent")
    return answers.withColumns(
        {
            "topic": F.when(is_valid_answer(), answered_topic()),
            "value": F.coalesce(rate, lookup_value("response", SKIN_TYPE_NUMBERS)),
        }
    )
