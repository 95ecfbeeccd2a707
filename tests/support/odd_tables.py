"""Small tables of edge-case rows. All names, addresses and corrupted texts are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sparkrefine.sources.schemas import TABLE_SCHEMAS

EM_SPACE = "\N{EM SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"


def june_datetime(day, hour=12):
    return datetime(2024, 6, day, hour)


ALL_COLUMNS = ["id", "title", "price", "sales", "free_shipping", "rating"]

LISTING_FILES = [
    (1, "a.parquet", "20240603", ["Id", "title", "price", "sales"], june_datetime(3)),
    (2, "b.parquet", "20240603", ["sales", "ID", "price"], june_datetime(5)),
    (3, "c.parquet", "20240609", ALL_COLUMNS, june_datetime(9)),
    (4, "c.parquet", "20240609", ALL_COLUMNS, june_datetime(25)),
    (5, "c.parquet", "20240609", ALL_COLUMNS, june_datetime(25)),
    (6, "empty.parquet", "20240610", [None, "id"], june_datetime(24, 0)),
    (7, "no-such-day.parquet", "20240230", ALL_COLUMNS, june_datetime(11)),
    (8, "no-such-day.parquet", "20240230", ALL_COLUMNS, june_datetime(12)),
    (9, "july.parquet", "20240701", ALL_COLUMNS, datetime(2024, 7, 1, 23, 59)),
    (10, "old.parquet", "20231231", ALL_COLUMNS, june_datetime(26)),
    (11, "old.parquet", "20231231", [], june_datetime(27)),
    (12, "short-day.parquet", "2024063", ALL_COLUMNS, june_datetime(13)),
    (13, "last.parquet", "20240630", ALL_COLUMNS, june_datetime(30)),
]

LISTING_ROWS = [
    (seller, title, price and Decimal(price), *rest)
    for seller, title, price, *rest in [
        (1, "lamp", "10.00", 3, None, None, 1),
        (1, "lamp", "10.00", 3, None, None, 1),
        (1, "Lamp!", "4.00", -1, None, None, 1),
        (2, "", "5.00", 4, None, None, 1),
        (None, " ", "1.00", 1, None, None, 1),
        (0, "caf%C3%A9 &amp;amp; cup", "2.50", 2, None, None, 1),
        (2, None, "5.00", 4, None, None, 2),
        (2, None, "5.00", 4, None, None, 2),
        (1, "lamp", "9.00", 1, True, float("nan"), 3),
        (77, "only in the first version", "1.00", 1, False, 4.5, 3),
        (78, "only in the second version", "1.00", 1, False, 4.5, 4),
        (1, "lamp", "8.00", 1, True, 3.0, 5),
        (79, f"Cafe{COMBINING_ACUTE} & cup", "0.00", None, None, None, 5),
        (3, "priceless", None, 2, None, None, 7),
        (4, "--", "-2.00", 1, None, None, 8),
        (1, "lamp", "8.00", 2, None, 1.0, 9),
        (5, "placeholder", "9999999999.99", 2147483647, None, None, 9),
        (6, "backfill", "60.00", 1, None, None, 10),
        (6, "short day", "1.00", 0, None, None, 12),
        (1, "lamp", "7.00", 1, None, None, 13),
        (7, "of an unknown file", "60.00", 1, True, 2.0, 99),
        *[
            (8, title, "1.00", 1, None, None, 13)
            for title in ("b", "a", "Z", "é", "😀", "\N{REPLACEMENT CHARACTER}")
        ],
    ]
]

TEXTS = [
    "The team was led by Robert (r.j.) Vale. RJ Vale thanked partner AB Okafor and US Treasury. CD Moreno came.",
    "Partners Ana (AB) Vorn and Abe ( ab ) Vorn met AB Vorn; counsel AB  Vorn and AB\tMcVorn too!AB Ko left.",
    "A merg-\n er closed.\r\n\r\nDirector Zélia(ZO) Vorn-Kel &amp; Mr. K. Dorn spoke. St.\nOrvane is a co-counsel",
    f"TEAM 📎 IO Glename{COMBINING_ACUTE}re and XY{NO_BREAK_SPACE}Brin' met 𝐁QR Holm. 𝐁team ST Lund? The partnership of UV Kamp.",
    "Associate Ivo (...) Tane &amp b, 100% a+b %E9 &amp;amp;amp; ﬁrm\rline led  by WX Yorr \t\n",
    f"{EM_SPACE} \n ",
    "Counsel Rita (RJ) Vale and director Robert (RJ) Vale signed. Team: AB O'Vorn, ABCDE Vorn, LLP Partners.",
    "",
    None,
]


def _links(*ids):
    return [f"/people/{short_id}" for short_id in ids]


GUEST_IDS = [f"guest-{i:03d}" for i in range(70)]
NEWS_BASE_URL = "https://firm.example/news/"

NEWS_SCRAPES = [
    (
        1,
        NEWS_BASE_URL + "a",
        "A &amp;amp; B",
        "2024-7-1",
        TEXTS[0],
        ["M&amp;A"],
        _links("ana"),
        ["Ana Vorn"],
        june_datetime(3),
    ),
    (
        9,
        NEWS_BASE_URL + "a",
        "A & B",
        "2024-7-1",
        TEXTS[0],
        ["M&A"],
        _links("ana"),
        ["Ana Vorn"],
        june_datetime(25),
    ),
    (
        15,
        NEWS_BASE_URL + "a",
        "A & B",
        "2024-7-1",
        TEXTS[1],
        ["M&A", None],
        _links("ana", "bo"),
        ["Ana Vorn", "Bo Kell"],
        june_datetime(4),
    ),
    (
        2,
        NEWS_BASE_URL + "caf%C3%A9",
        "Café",
        "2024-02-30",
        TEXTS[2],
        ["Tax", " tax "],
        _links("ana", "bo", "ana"),
        [],
        june_datetime(5),
    ),
    (
        3,
        NEWS_BASE_URL + "café",
        None,
        "",
        TEXTS[0],
        ["Tax", "--", ""],
        _links("bo", "cy"),
        ["Bö Kel", None],
        june_datetime(26),
    ),
    (4, None, "no url", None, TEXTS[4], None, None, None, june_datetime(6)),
    (
        5,
        None,
        "no url",
        " 2024-07-01",
        TEXTS[3],
        [],
        [None, "/people/", "bare"],
        ["李明", "", " R2 & D2 "],
        june_datetime(27),
    ),
    (
        6,
        NEWS_BASE_URL + "b/",
        "slash",
        "0000-01-01",
        TEXTS[5],
        ["Tax"],
        _links("ana", "bo", "dead"),
        ["A B C D (E)"],
        june_datetime(7),
    ),
    (
        7,
        NEWS_BASE_URL + "c/",
        "slash",
        "2024-07-01\n",
        TEXTS[6],
        ["Banking"],
        [],
        None,
        june_datetime(24, 0),
    ),
    (
        8,
        NEWS_BASE_URL + "d?x=1&copy=2",
        "query",
        "0001-1-1",
        TEXTS[4],
        ["Banking"],
        _links("z%C3%A9"),
        ["Z&eacute; O’Vorn-Kel"],
        june_datetime(8),
    ),
    (
        10,
        NEWS_BASE_URL + "e",
        None,
        "2024-07-01T10:00",
        None,
        None,
        None,
        None,
        june_datetime(9),
    ),
    (
        11,
        NEWS_BASE_URL + "e",
        "",
        "2024-07-01T10:00",
        "",
        [],
        [],
        [],
        june_datetime(10),
    ),
    (
        12,
        NEWS_BASE_URL + "e",
        "",
        "２０２４-07-01",
        "",
        [None],
        [],
        [],
        june_datetime(11),
    ),
    (
        13,
        NEWS_BASE_URL + "crowd-1",
        "crowd",
        "2024-06-30",
        TEXTS[7],
        ["Tax"],
        _links(*GUEST_IDS, "cy"),
        ["Søren Groß"],
        june_datetime(12),
    ),
    (
        14,
        NEWS_BASE_URL + "crowd-2",
        "crowd",
        "1582-10-10",
        TEXTS[8],
        ["Tax"],
        _links(*GUEST_IDS[2:], "cy", "ana"),
        ["Cy"],
        june_datetime(28),
    ),
    (
        16,
        "",
        "empty url",
        "2024-02-29",
        TEXTS[6],
        ["Tax"],
        _links("solo"),
        ["An Vor"],
        june_datetime(13),
    ),
]

_BRIEF_BASE_URL = "https://briefs.example/"
DEAL_BRIEFS = [
    (
        1,
        "Deal Brief",
        _BRIEF_BASE_URL + "1",
        "A &amp; B",
        "2024-07-01",
        TEXTS[0],
        ["Tax"],
        _links("ana", "di"),
        None,
        june_datetime(3),
    ),
    (
        1,
        "Deal Brief",
        _BRIEF_BASE_URL + "1",
        "A &amp; B",
        "2024-07-01",
        TEXTS[0],
        ["Tax"],
        _links("ana", "di"),
        None,
        june_datetime(3),
    ),
    (
        2,
        f"\tDEAL BRIEF{NO_BREAK_SPACE}",
        _BRIEF_BASE_URL + "1",
        "newer",
        None,
        TEXTS[2],
        ["Tax"],
        _links("di"),
        [],
        june_datetime(3, 23),
    ),
    (
        3,
        "deal  brief",
        _BRIEF_BASE_URL + "1",
        "newest but bad",
        "2024-07-01",
        TEXTS[1],
        ["T%61x"],
        _links("di", "ana"),
        [],
        june_datetime(4, 0),
    ),
    (4, None, None, None, "never", None, None, None, None, june_datetime(4)),
    (5, "deal brief", "", "no url", "2024-7-2", TEXTS[4], [], [], [], june_datetime(5)),
    (6, "deal brief", None, "no url", "never", TEXTS[3], [], [], [], june_datetime(5)),
    (
        7,
        "deal brief",
        _BRIEF_BASE_URL + "%32",
        "bad date",
        "",
        TEXTS[5],
        ["Energy"],
        ["/people/"],
        [],
        june_datetime(3),
    ),
]


def _make_profile(path, name, email=None, locations=None, **extra_fields):
    url = f"https://firm.example/{path}"
    return {
        "id": path,
        "url": url,
        "name": name,
        "email": email,
        "locations": locations,
        **extra_fields,
    }


def _make_crawl_record(crawl_id, day, *args, **kwargs):
    profile = _make_profile(*args, **kwargs)
    return (
        crawl_id,
        date(2024, 6, day),
        *(profile.get(name) for name in TABLE_SCHEMAS["profile_crawls"].names[2:]),
    )


PROFILE_CRAWLS = [
    _make_crawl_record(
        1,
        2,
        "people/ana",
        "Ana Vorn",
        "ana@firm.example",
        ["Dravmouth, D.V.", "dravmouth dv"],
    ),
    _make_crawl_record(
        2,
        9,
        "people/ana",
        "Ana Vorn",
        "ana@firm.example",
        ["Oskholm"],
        job_title="Counsel",
    ),
    _make_crawl_record(
        3,
        9,
        "staff/ana",
        "Ana Vorn",
        "ana@firm.example",
        ["Oskholm"],
        job_title="Partner",
    ),
    _make_crawl_record(
        4,
        23,
        "ana",
        "Ana Vorn",
        "ana@firm.example",
        [" São Brelho ", "Oskholm", None],
        practices=["Tax", "Tax"],
    ),
    _make_crawl_record(
        5, 2, "people/bo", "Bö Kel", " BO@firm.example\t", [], bio="a||", admitted=1999
    ),
    _make_crawl_record(
        6, 16, "people/bo", "Bö Kel", "bo2@firm.example", ["--", None], awards=[None]
    ),
    _make_crawl_record(7, 16, "people/bo-2", "Bo  Kel", "bo@firm.example", ["Oskholm"]),
    _make_crawl_record(8, 23, "people/bo-3", None, "bo2@firm.example", None),
    _make_crawl_record(9, 2, "people/cy", "Cy", "", ["OSKHOLM!"]),
    _make_crawl_record(
        10, 9, "people/cy", "Cy", "", ["Oskholm"], practices=[None, "b", "a", "b"]
    ),
    _make_crawl_record(11, 9, "people/zé", "Zé O'Vorn Kel", "", ["New_Halvex"]),
    _make_crawl_record(12, 30, "people/", "No Id", "ana@firm.example", ["Oskholm"]),
    _make_crawl_record(13, 30, None, "No Id", "bo@firm.example", ["Oskholm"]),
    _make_crawl_record(14, 2, "people/li", "李明", None, ["Oskholm"]),
    _make_crawl_record(
        15, 2, "people/solo", "Rob Vale 3rd & Co Ltd", None, ["Oskholm"]
    ),
]

VALID_BODIES = [
    json.dumps(
        [
            _make_profile(
                "people/ana",
                "Ana Vorn",
                "ana@firm.example",
                ["Oskholm", "Oskholm", "Frevgard"],
            ),
            _make_profile("staff/ana", "Ana", None, []),
            _make_profile(
                "people/cy",
                "Cy Dorn",
                "",
                None,
                admitted=-2147483648,
                extra={"nested": [1]},
            ),
        ],
        indent=2,
    ),
    '[{"locations": [null, "--", " Île-d\'Orvanne "], "id": "new"}, {}, {"id": null, "name": "b"}, {"id": "x/"}]',
    " [] \n",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>Too many requests</html>",
    '[{"id": "cut/off", "name": "Cu',
    '{"id": "not/in-an-array"}',
    '[{"id": "trailing/text"}] and more',
    '[{"id": "two/arrays"}], []',
    '[{"id": "closes/early"}]], "seal": "0"}',
    '[{"id": "sound/neighbour"}, {"id": 7}]',
    '[{"id": "a/null-object"}, null]',
    '[{"id": "a/number-object"}, 1]',
    '[[{"id": "nested/array"}]]',
    '[{"id": "a/b", "admitted": "1999"}]',
    '[{"id": "a/b", "admitted": 1999.5}]',
    '[{"id": "a/b", "admitted": 2147483648}]',
    '[{"id": "a/b", "name": true}]',
    '[{"id": "a/b", "bio": {"text": "x"}}]',
    '[{"id": "a/b", "bio": {"twice": 1, "twice": 2}}]',
    '[{"id": "a/b", "locations": "Oskholm"}]',
    '[{"id": "a/b", "locations": ["Oskholm", 1]}]',
    '[{"id": "a/b", "awards": [[]]}]',
    "[{'id': 'single/quotes'}]",
]
PROFILE_FILES = [
    (file_id, f"roster_{file_id}.json", june_datetime(30), body)
    for file_id, body in enumerate(VALID_BODIES + MALFORMED_BODIES)
]


def _make_span(text, mention, label="PERSON"):
    return text.index(mention), text.index(mention) + len(mention), label


_CONTEXT_BOUNDARY_TEXT = (
    "team"
    + " " * 116
    + "Ana Vorn"
    + " " * 117
    + "teamwork "
    + "x" * 200
    + " Bo O’Kel and bo  o'kel"
)
ANNOTATED_PASSAGES = [
    (
        1,
        TEXTS[0],
        [
            _make_span(TEXTS[0], " RJ Vale "),
            _make_span(TEXTS[0], "Okafor"),
            _make_span(TEXTS[0], "CD Moreno"),
        ],
        False,
    ),
    (
        2,
        TEXTS[1],
        [
            _make_span(TEXTS[1], "AB Vorn"),
            _make_span(TEXTS[1], "AB Vorn"),
            _make_span(TEXTS[1], "Ana (AB) Vorn"),
        ],
        False,
    ),
    (
        3,
        TEXTS[2],
        [
            None,
            (None, 3, "PERSON"),
            (5, 2, "PERSON"),
            (-1, 4, "PERSON"),
            (0, 999, "PERSON"),
            (0, 6, None),
        ],
        False,
    ),
    (
        4,
        TEXTS[3],
        [
            _make_span(TEXTS[3], "IO Glename"),
            _make_span(TEXTS[3], "XY", "ORG"),
            (1, 2147483647, "ORG"),
        ],
        True,
    ),
    (
        5,
        _CONTEXT_BOUNDARY_TEXT,
        [
            _make_span(_CONTEXT_BOUNDARY_TEXT, "bo  o'kel"),
            _make_span(_CONTEXT_BOUNDARY_TEXT, "Ana Vorn"),
            _make_span(_CONTEXT_BOUNDARY_TEXT, "Vorn", "person"),
            _make_span(_CONTEXT_BOUNDARY_TEXT, "Bo O’Kel"),
        ],
        True,
    ),
    (6, TEXTS[6], None, True),
    (7, None, [(0, 1, "PERSON")], True),
    (8, TEXTS[4], [], False),
    (9, "", [(0, 0, "PERSON")], True),
]

COLUMN_CONFIG = [
    ("ledger_entries", ["posted_on", "BELNR", "amount", "number"]),
    ("ledger_entries", ["posted_on", "BELNR", "amount", "number"]),
    ("Ledger_Entries", ["belnr"]),
    ("listing_rows", ["Id", "sales", "id"]),
    ("listing_files", []),
    ("news_scrapes", ["url", None, "desk.phone", "url.x"]),
    ("deal_briefs", ["url"]),
    ("deal_briefs", None),
    ("profile_crawls", None),
]

LEDGER_ENTRIES = [
    (
        "007",
        1,
        0,
        Decimal("-2.30"),
        date(2024, 7, 1),
        ' padded, "quoted" \\ memo\nin two lines ',
    ),
    ("007", 1, 0, Decimal("-2.30"), date(2024, 7, 1), ""),
    ("008", None, None, None, None, None),
    ("008", None, None, None, None, None),
    ("009", 2, 1, Decimal("-4.60"), date(2023, 12, 31), "carriage\r\nreturn\\"),
]

EDGE_CASE_ROWS = {
    "listing_rows": LISTING_ROWS,
    "listing_files": LISTING_FILES,
    "news_scrapes": NEWS_SCRAPES,
    "deal_briefs": DEAL_BRIEFS,
    "profile_files": PROFILE_FILES,
    "profile_crawls": PROFILE_CRAWLS,
    "annotated_passages": ANNOTATED_PASSAGES,
    "column_config": COLUMN_CONFIG,
    "ledger_entries": LEDGER_ENTRIES,
}
EMPTY_TABLE_ROWS = {name: [] for name in TABLE_SCHEMAS} | {
    "column_config": COLUMN_CONFIG
}


def write_file(path, name, rows):
    """Write the rows of a raw table to a single Parquet file."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write(output_dir, tables):
    """Write each table to ``output_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_file(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)
