"""The shop's review-survey vocabulary, and the features that are derived from it."""

# Ordinal score of each response. Higher is always better, so a mild product scores 2 on irritation.
RESPONSE_SCORES = {
    "좋음": 2,  # good
    "보통": 1,  # average
    "좋지않음": 0,  # not good
    "순함": 2,  # mild
    "적당함": 1,  # moderate
    "자극적임": 0,  # irritating
    "없음": 2,  # none
    "심함": 0,  # severe
}

# Letter code of each skin type.
SKIN_TYPE_LETTERS = {
    "건성": "a",  # dry
    "지성": "b",  # oily
    "복합성": "c",  # combination
    "민감성": "d",  # sensitive
}

# Keyword of each topic. A question belongs to the first topic whose keyword it contains.
TOPIC_KEYWORDS = {
    "spreadability": "발림성",
    "skin_type": "피부타입",
    "irritation": "자극도",
    "stickiness": "끈적임",
    "scent": "향",
}

# Keywords of the questions that apply only to make-up products.
MAKEUP_KEYWORDS = {
    "colour": "발색력",
    "tone": "피부톤",
    "wear": "지속력",
}

TOPICS = tuple(TOPIC_KEYWORDS)
SCORES = tuple(topic for topic in TOPICS if topic != "skin_type")
SKIN_TYPES = tuple(SKIN_TYPE_LETTERS.values())
SKIN_COLUMNS = tuple(f"skintype_{letter}" for letter in SKIN_TYPES)
MEASURES = (*SCORES, "price")
FEATURES = (*MEASURES, *SKIN_COLUMNS)

# Default number of segments. Predictions get extra probability columns only for extra segments.
N_SEGMENTS = 5


def probability_names(n_segments: int) -> tuple[str, ...]:
    """Return the probability column name for each segment."""
    return tuple(f"p{segment}" for segment in range(n_segments))


PROBABILITIES = probability_names(N_SEGMENTS)
