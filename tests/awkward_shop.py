"""A small synthetic shop dataset with deliberately corrupted rows and HTML.

Values are sampled from short lists, so that ties, duplicates and hot keys are common.
"""

import random
import unicodedata
from pathlib import Path

from shelfwise.sources.schemas import INPUT_TABLES
from tests.helpers import timestamp_at, write_tables

NAN, INF = float("nan"), float("inf")
IDS = ["7", "70", "1000", "999", *(str(100 + n) for n in range(56))]
HOURS = [-400, -169, -168, -30, -24.5, -24, -0.001, 0, 0.5, 1, 1.5, 23.999, 24, 49, 200]
SKIN_TYPES = ["건성", "지성", "복합성", "민감성"]
SURVEY = {
    "발림성은 어떤가요?": ["좋음", "보통", "좋지않음"],
    "피부타입을 알려 주세요": SKIN_TYPES,
    "향료 자극도": ["순함", "적당함", "자극적임"],
    "유분 & 끈적임": ["없음", "적당함", "심함"],
    "향": ["좋음", "보통", "좋지않음"],
}
EDGE_CASE_QUESTIONS = [
    "향의 지속력",
    "발색력",
    "피부톤",
    "포장",
    "피부타입별 발림성",
    "",
    None,
]
EDGE_CASE_RESPONSES = [
    " 좋음\t",
    unicodedata.normalize("NFD", "건성"),
    "좋음\xa0",
    "모름",
    "",
    None,
]
BRANDS = ["Pré", "PRÉ ", " pré\n", "가나", "B&B", "", "  ", None]
NAMES = ["Toner", 'Cream "Rich"', "크림\n🧴", "Ａ", "", None]
PRODUCT_URL = "https://shop.example/Product/"


def _random_skewed_id(rng: random.Random) -> str:
    return IDS[0] if rng.random() < 0.33 else rng.choice(IDS)


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 20
    rng.shuffle(rows)
    return rows


def _make_products(rng: random.Random) -> list[tuple]:
    rows = [
        (
            _random_skewed_id(rng),
            rng.choice(NAMES),
            rng.choice(BRANDS),
            rng.choice([None, 0, 9_000, 9_000, 9_000, 25_500, 140_001]),
            rng.choice([None, 0, 12, 3_400]),
            timestamp_at(rng.choice(HOURS) + rng.choice([0, 0, 2, 3])),
        )
        for _ in range(300)
    ]
    return _add_duplicates(
        rng, [*rows, ("unsurveyed", None, None, None, None, timestamp_at(0))]
    )


def _make_review_detail(rng: random.Random) -> list[tuple]:
    rows = [("unlisted", "향", "좋음", 100.0, 0, timestamp_at(0))]
    for _ in range(200):
        pdt_id = _random_skewed_id(rng)
        crawled_at = timestamp_at(rng.choice(HOURS))
        pairs = [
            (question, answer) for question in SURVEY for answer in SURVEY[question]
        ]
        for pos, (question, response) in enumerate(rng.sample(pairs, 14)):
            percent = rng.choice([0.0, 25.0, 49.0, 50.0, 50.0, 33.75])
            if rng.random() < 0.1:
                percent = rng.choice([None, NAN, INF, -INF, -12.25, 140.0])
            if rng.random() < 0.08:
                question = rng.choice([*EDGE_CASE_QUESTIONS, *SURVEY])
            if rng.random() < 0.05:
                response = rng.choice(EDGE_CASE_RESPONSES)
            rows.append((pdt_id, question, response, percent, pos // 2, crawled_at))
    return _add_duplicates(rng, rows)


def make_labelled_rows(rng: random.Random, n_rows: int) -> list[tuple]:
    """Generate labelled products, a third of which have identical features.

    Scent is constant, segment 3 has one product and segment 4 is empty.
    """
    rows = []
    for index in range(n_rows):
        scores = [rng.choice([0, 50, 100, 150, 200]) for _ in range(3)]
        price, skin = rng.choice([5_000.0, 9_990.0, 20_000.0, 61_500.5]), rng.randrange(
            3
        )
        if index % 3 == 0:
            scores, price, skin = [100, 100, 100], 20_000.0, 0
        cluster = (
            (scores[0] > 100) + (price > 15_000)
            if rng.random() < 0.9
            else rng.randrange(3)
        )
        indicators = [int(skin == i) for i in range(4)]
        rows.append((str(index * 7), *scores, 80, price, *indicators, cluster))
    return [*rows, ("luxury", 200, 200, 0, 80, 900_000.0, 0, 1, 0, 0, 3)]


def make_request_rows(rng: random.Random, n_rows: int) -> list[tuple]:
    rows = []
    for index in range(n_rows):
        prefs = [rng.choice([0, 25, 50, 75, 100, 200]) for _ in range(4)]
        prefs += [
            rng.choice([0.0, 5_000.0, 20_000.0, 70_000.0]),
            rng.choice(SKIN_TYPES),
        ]
        if index % 3 == 0:
            prefs = [100, 100, 100, 50, 30_000.0, "건성"]
        elif rng.random() < 0.4:
            edge_cases = [[None, -10, 999]] * 4 + [
                [None, NAN, INF, -INF, 9e6],
                EDGE_CASE_RESPONSES,
            ]
            field = rng.randrange(6)
            prefs[field] = rng.choice(edge_cases[field])
        rows.append(
            (
                index,
                rng.choice([None, 1, 2, index]),
                timestamp_at(rng.choice(HOURS)),
                *prefs,
            )
        )
    return _add_duplicates(rng, [*rows, (-1, None, timestamp_at(0), *[None] * 6)])


def _make_card_html(rng: random.Random) -> str:
    pdt_id = _random_skewed_id(rng)
    link = f'<a href="/Product/{pdt_id}">'
    if rng.random() < 0.25:
        link_variants = [
            f"<A HREF=/Product/00{pdt_id}>",
            "<a href='/Product/5?from=list'>",
            "<a>",
            "",
        ]
        link = rng.choice(
            [*link_variants, f'<a href="/{"9" * 19}">', '<a href="/1\n">']
        )
    price = rng.choice(
        ["9,000", " 25,500\n", "140,001", "61,000", "품절", "1 000", "１２"]
    )
    count = rng.choice(["12", "3,400", "999+", ""])
    fields = [
        rng.choice(
            ['<div class="brand">B&amp;B</div>', "<DIV CLASS=brand>가나&nbsp;</DIV>"]
        ),
        rng.choice(
            [
                "<div class='x ellipsis'> Cream <b>Rich</div>",
                "<div class=ellipsis></div>",
            ]
        ),
        f'<span class="no_discount_price">1</span><span class="discount_price">{price}</span>',
        rng.choice(
            [
                f'<div class="review_box"> <div class="review_count">{count}</div> </div>',
                f'<div class="review_box"><div class="review_count">{count}</div></div>',
                '<div class="review_box"> </div>',
                '<div class="review_box"></div>',
            ]
        ),
    ]
    fields_html = "".join(field for field in fields if rng.random() < 0.95)
    badges = rng.choice(["", "", '<ul><li><a href="/Coupon/15">쿠폰</a></li></ul>'])
    return f'<li>{link}<img alt="a > b">{fields_html}</a>{badges}</li>\n'


def _simulate_fetch(rng: random.Random, body: str) -> str | None:
    ignored_markup = '<script>"<div class=brand>"</script><!-- <div class="pdt_review--score"></div> -->'
    html = f"<!DOCTYPE html><html><body>{ignored_markup}{body}</body></html>\r\n"
    return rng.choice([html] * 12 + [None, "", html[: rng.randrange(len(html))]])


def _make_listing_pages(rng: random.Random) -> list[tuple]:
    rows = []
    for fetch_id in rng.sample(range(1_000), 60):
        page = rng.randrange(6)
        cards = "".join(_make_card_html(rng) for _ in range(rng.randrange(16)))
        html = _simulate_fetch(
            rng, f'<div class="wide thumbnail_list"><hr><ul>{cards}</ul></div>'
        )
        url = f"https://shop.example/{rng.choice('ab')}?page={page}"
        rows.append((fetch_id, url, page, timestamp_at(rng.choice(HOURS)), html))
    return rows


def _make_survey_html(rng: random.Random) -> str:
    def maybe_omit(markup: str) -> str:
        return markup if rng.random() < 0.996 else ""

    blocks = []
    for question, responses in SURVEY.items():
        answers = []
        for response in rng.sample(responses, rng.randint(2, 3)):
            percent = rng.choice(
                ["25%", "0%", " 64 %\n", "<span>7</span>&#x25;", "100%"]
            )
            if rng.random() < 0.006:
                percent = rng.choice(["64", "12.5%", "--%"])
            parts = maybe_omit(f"<strong>{response}</strong>") + maybe_omit(
                f"<em>{percent}</em>"
            )
            answers.append(f'<div class="pdt_review--per on">{parts}</div>')
        title = maybe_omit(maybe_omit(f"<h5>{question.replace('&', '&amp;')}</h5>"))
        answers_html = f'<div class="pdt_review--per-list">{"".join(answers)}</div>'
        blocks.append(f'<div class="pdt_review--score">{title}{answers_html}</div>')
    return "<h5>상품 설명</h5><em>3%</em>" + "".join(
        blocks[: rng.choice([0, 3] + [5] * 8)]
    )


def _make_product_pages(rng: random.Random) -> list[tuple]:
    rows = []
    for fetch_id in rng.sample(range(1_000), 240):
        pdt_id = _random_skewed_id(rng)
        url = PRODUCT_URL + (pdt_id if rng.random() < 0.95 else _random_skewed_id(rng))
        html = _simulate_fetch(rng, _make_survey_html(rng))
        rows.append((fetch_id, url, pdt_id, timestamp_at(rng.choice(HOURS)), html))
    return rows


def write(directory: Path, seed: int = 5) -> str:
    rng = random.Random(seed)
    return write_tables(
        directory,
        crawl_plan=[
            (1, "https://shop.example/a", 0, 7),
            (2, "https://shop.example/a", 1, 2),
            (3, "https://shop.example/b", 1, 4),
            (4, "https://shop.example/b", 1, 0),
        ],
        listing_pages=_make_listing_pages(rng),
        product_pages=_make_product_pages(rng),
        pages=[
            (1, "u", None),
            (
                2,
                "u",
                "<H1>a<h1>b</H1>c<div class='x ad'><a>no</a><a href=1></div><div class=Ad>",
            ),
            (
                3,
                "u",
                '<nav><ul><li><a href="?a&amp;b&c=1">x<li>in</ul><p><ul><li>y</nav><h1',
            ),
            (
                4,
                "u",
                "<h1>1 < 2 &am<!-- c -->p;<style>h1{}</style><br/>&lt;</p></h1><h1></h1>",
            ),
        ],
        products=_make_products(rng),
        review_detail=_make_review_detail(rng),
        labeled_products=make_labelled_rows(rng, 240),
        shopper_requests=make_request_rows(rng, 300),
    )


def write_empty_tables(directory: Path) -> str:
    return write_tables(directory, **{name: [] for name in INPUT_TABLES})
