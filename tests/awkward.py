"""A small snapshot of edge-case rows. All data, including malformed text, is synthetic."""

import json
from datetime import date

from seriesmart import schemas
from tests.support import NOW, day, at_minute, month, named

MAX_DECIMAL = "999999999999.999999"
MAX_BIGINT = 2**63 - 1
URL = "https://statistics.example/points"

NUMERIC_STRINGS = [
    *(
        "1.234,56",
        "5.1234",
        "",
        " ",
        ".",
        ",",
        ",5",
        "1,",
        "+1,5e2",
        "-0,0000005",
        "9,9e30",
    ),
    *(
        "1.000.000.000.000",
        "999.999.999.999,9999994",
        "999999999999,9999995",
        "null",
        "NaN",
    ),
    *(
        "\N{NO-BREAK SPACE}7,5\n",
        "1,2,3",
        "0x1F",
        "2f",
        "d'x",
        '"7,1"',
        "1 234",
        "0.123",
        "-12",
    ),
    "see the note " * 400,
]


def body(*observations) -> str:
    """Build a JSON response body from (date string, value) pairs."""
    return json.dumps(
        [{"data": date_str, "valor": value} for date_str, value in observations]
    )


def _make_silver_series(
    series_id: int, values: list, date_fn=day, loaded=lambda n: at_minute(n * 7 % 5)
) -> list:
    """Build silver rows for one series, loaded out of date order. None values leave gaps."""
    return named(
        "series_id ref_date value_num load_ts",
        *(
            (series_id, date_fn(n), v, loaded(n))
            for n, v in enumerate(values, 1)
            if v is not None
        ),
    )


_CATALOG = named(
    "series_id series_name unit frequency source_url active",
    (0, "zero id", "index", "daily", URL, True),
    (-5, "negative id", "LCU million", "WEEKLY", URL, True),
    (1, "quote", "LCU per unit", "daily", URL, True),
    (2, "o'neil é ", None, "", URL, True),
    (3, "retired", "% per year", "daily ", URL, False),
    (4, "no address", "LCU million", "quarterly", "", True),
    (5, "new", "", "yearly", URL, True),
    (6, "new and silent", "index", "irregular", URL, True),
    (432, "policy", "% per year", "daily", URL, True),
    (433, "inflation", "% per month", "Monthly", URL, True),
    (MAX_BIGINT, "extremes", "LCU per unit", "monthly", URL, True),
)

_SILVER = [
    *_make_silver_series(
        1,
        [
            4,
            4.1,
            3.9975,
            0,
            4,
            -1,
            None,
            *(4 + n * n % 7 / 10 for n in range(45)),
            8,
            8.2,
        ],
    ),
    *_make_silver_series(
        2, [-4, -5, -5, 0, 0, *(20 + n * n * n % 11 for n in range(50))]
    ),
    *_make_silver_series(3, [7] * 60),
    *_make_silver_series(4, [1, 2, None, None, 3], lambda n: month(117 + 3 * n)),
    *_make_silver_series(-5, [1, None, 2, 3, None, None, 4], lambda n: day(6 * n - 20)),
    *_make_silver_series(5, [1, None, 2], lambda n: date(1967 + n, 12, 31)),
    *_make_silver_series(99, [5]),
    *_make_silver_series(98, [7, 7.5], loaded=lambda n: NOW),
    *_make_silver_series(
        432, [10.5, 10.5, None, 10.25, 10.5], lambda n: day(40 * n - 60)
    ),
    *_make_silver_series(
        433,
        [
            MAX_DECIMAL,
            MAX_DECIMAL,
            -100,
            -250,
            0,
            None,
            *(n % 13 / 10 for n in range(52)),
        ],
        lambda n: month(62 + n),
        lambda n: "2025-04-01" if n == 30 else "2025-03-31T23:59:59.999999",
    ),
    *_make_silver_series(97, [n % 13 / 10 for n in range(52)], lambda n: month(68 + n)),
    *_make_silver_series(
        MAX_BIGINT, ["0.000001", MAX_DECIMAL, f"-{MAX_DECIMAL}", "-0.000001", 3, 1]
    ),
]

_BRONZE = named(
    "series_id ref_date value_raw payload_json source ingested_at",
    *(
        (2, day(45 + n), text, None, "", at_minute(n * 700))
        for n, text in enumerate(NUMERIC_STRINGS)
    ),
    (
        1,
        day(1),
        "4,0",
        '{"data":"01/01/2025","valor":"4,0"}',
        "old",
        "2025-06-11T23:59:59.999999",
    ),
    (
        1,
        day(2),
        "4,2",
        '{ "valor": "4,2", "x": 1, "data": "2\\/1\\/2025" }',
        "old",
        "2025-06-12",
    ),
    (1, day(3), "n/d", '{"data":"04/01/2025","valor":"n/d"}', "old", at_minute(0)),
    (1, day(4), "2000", '{"data":"04/01/2025","valor":2e3}', "old", at_minute(0)),
    (1, day(5), "null", '{"data":"05/01/2025","valor":null}', "old", at_minute(0)),
    (1, day(6), "1", '{"data":"06/01/2025","valor":"1 "}', "old", at_minute(0)),
    (1, day(7), "1", '{"data":null,"valor":true}', "old", at_minute(0)),
    (1, day(900), "1", '{"DATA":"08/01/2025","valor":"1"}', "old", at_minute(0)),
    (3, day(200), 'a"b', '{"data":"19/07/2025","valor":"a"b"}', "old", at_minute(0)),
    (
        4,
        "1969-12-31",
        "1.5",
        '{"data":"31/12/1969","valor":"1.5"} and more',
        "old",
        at_minute(0),
    ),
    (99, day(2), "1", "[]", "old", at_minute(0)),
)

_REQUESTS = named(
    "request_id series_id window_start window_end requested_at",
    *(
        (
            request_id,
            series_id,
            "2015-01-01" if series_id == 5 else day(150),
            day(181),
            at_minute(-5),
        )
        for request_id, series_id in enumerate(
            [1, 1, 2, 3, 5, 77, 432, 433, 6, 4, MAX_BIGINT], 1
        )
    ),
)

_MALFORMED_ELEMENTS = """[null, 7, "x", [], {}, {"valor": "1"}, {"data": "", "valor": 1},
    {"data": null, "valor": 1}, {"data": "3/2/2025"}, {"DATA": "3/2/2025", "VALOR": "1"},
    {"data": 20250203, "valor": "1"}, {"data": "31/02/2025", "valor": "1"},
    {"data": "01/02/25", "valor": "1"}, {"data": "1/2/2025\\n", "valor": "1"},
    {"data": "1\\/2\\/2025", "valor": 6.20, "x": 1}, {"data": "2/6/2025", "valor": null},
    {"data": "3/6/2025", "valor": 2e3}, {"data": "4/6/2025", "valor": false},
    {"data": "5/6/2025", "valor": [1, 2]}]"""

_RESPONSES = named(
    "response_id request_id http_status fetched_at body",
    (
        1,
        1,
        200,
        at_minute(5),
        body(("27/6/2025", "5,0"), ("30/06/2025", "9"), ("30/6/2025", "5,125")),
    ),
    (
        2,
        2,
        200,
        at_minute(1),
        body(("27/06/2025", "1,0"), ("01/01/2025", "9,9"), ("2/7/2025", "1")),
    ),
    (3, 2, 500, at_minute(9), body(("27/06/2025", "2,0"))),
    (4, 3, 200, at_minute(0), _MALFORMED_ELEMENTS),
    (
        5,
        3,
        200,
        at_minute(0),
        body(*((f"{n}/5/2025", t) for n, t in enumerate(NUMERIC_STRINGS, 1))),
    ),
    (6, 4, 200, at_minute(5.001), body(("01/06/2025", "1"))),
    (
        7,
        5,
        200,
        at_minute(-6),
        body(("31/12/2014", "1"), ("1/1/2015", "2"), ("30/6/2024", "n/d")),
    ),
    (8, 6, 200, at_minute(0), body(("01/06/2025", "1"))),
    (
        9,
        7,
        200,
        at_minute(0),
        body(("01/07/2024", "9"), ("01/07/2025", "11"), ("1/7/2024", "n/d")),
    ),
    (10, 8, 200, at_minute(0), "[]"),
    (11, 9, None, at_minute(0), None),
    (12, 9, 429, at_minute(-5), ""),
    (13, None, 200, at_minute(0), "<html>"),
    (14, 404, 200, at_minute(0), None),
    (15, 11, 200, at_minute(0), '{"data": "01/06/2025", "valor": "1"}'),
    (16, 11, 200, at_minute(0), body(("01/06/2025", "1"))[:-3]),
    (17, 11, 200, at_minute(0), body(("01/06/2025", "1")) + "]"),
)

_FEED = named(
    "arrival_id series_id ref_date value_raw payload_json source received_at",
    *[(9, 1, day(1), "4,0", "{}", None, "2025-01-31T23:59:59.999999")] * 3,
    (8, 1, day(1), "4,0 ", "{}", "b", "2025-02-01"),
    (6, 1, day(1), "4,0", "{}", "c", "2025-04-10"),
    (7, 1, day(1), "4,5", None, "d", "2025-04-10"),
    (5, 1, day(2), "4,1", None, "e", "2025-01-02"),
    (10, 1, day(7), "4,3", None, "f", "2025-07-01"),
    (11, 1, day(170), "1", None, "", "2025-03-01"),
    (12, 1, day(170), "2", None, "g", "2025-06-19"),
    (13, 1, "2024-06-30", "3", None, "h", "2025-06-20"),
    (14, 77, day(3), "3", None, "i", "2025-06-20"),
    *[(15, None, None, None, None, None, "2025-06-20T00:59:59")] * 2,
    (16, 2, None, "9e12", None, "j", "2025-06-20T01:00"),
    (17, 2, day(1), None, None, "k", "2025-06-20T01:00"),
    *(
        (n, 2, day(n), text, None, "l", at_minute(n))
        for n, text in enumerate(NUMERIC_STRINGS, 100)
    ),
)


def _make_catalog_entry(series_id, **fields) -> dict:
    return {
        "series_id": series_id,
        "series_name": "listed",
        "source_url": URL,
        **fields,
    }


_CATALOG_PAYLOADS = [
    [
        _make_catalog_entry(20),
        _make_catalog_entry("21", frequency=""),
        _make_catalog_entry(0),
        _make_catalog_entry("tbd"),
        _make_catalog_entry(-22),
        _make_catalog_entry("-23"),
    ],
    {
        "rows": [
            _make_catalog_entry(20, unit="index"),
            None,
            7,
            _make_catalog_entry(2**63),
        ],
        "data": [_make_catalog_entry(24)],
    },
    {
        "rows": "none",
        "data": [
            _make_catalog_entry(25, active=None),
            _make_catalog_entry(26, active="yes"),
            _make_catalog_entry(3),
        ],
    },
    {
        "SERIES_ID": 27,
        "series_id": None,
        "SERIES_NAME": " Up ",
        "SOURCE_URL": URL,
        "ACTIVE": False,
    },
    [
        _make_catalog_entry(28, series_name=5),
        _make_catalog_entry(29, source_url=""),
        {"Series_Id": 30, "source_url": URL},
    ],
    [
        _make_catalog_entry(31, active=None, ACTIVE=True, unit=3),
        _make_catalog_entry(1.5),
        _make_catalog_entry(True),
        _make_catalog_entry(25),
    ],
    {"rows": []},
    "text",
]
_EXPORTS = named(
    "export_id exported_at body",
    *(
        (n, at_minute(-n), text)
        for n, text in enumerate([*map(json.dumps, _CATALOG_PAYLOADS), None, "", "[{"])
    ),
)

EDGE_CASE_TABLES = {
    schemas.CATALOG: _CATALOG,
    schemas.SILVER: _SILVER,
    schemas.BRONZE: _BRONZE,
    schemas.REQUESTS: _REQUESTS,
    schemas.RESPONSES: _RESPONSES,
    schemas.FEED: _FEED,
    schemas.EXPORTS: _EXPORTS,
    schemas.MART: named(
        "ref_date usd_brl_ptax selic_meta_aa",
        ("2013-12-01", 4, 10),
        *((day(n), None, None) for n in range(1, 10)),
        (day(10), 3.9, 10.25),
        (day(300), None, None),
    ),
    schemas.EVENTS: named(
        "event_id series_id ref_date event_type event_value details created_at",
        (1, 1, day(2), "SPIKE_UP", 4.1, '{"pct_change": 2.5}', NOW),
        (2, 1, day(2), "SPIKE_DOWN", None, '{"pct_change": "99"}', NOW),
        (
            3,
            1,
            day(3),
            "SPIKE_DOWN",
            None,
            '{"x": {"pct_change": 9}}',
            "2025-04-05T16:45:00.00001",
        ),
        (
            4,
            1,
            day(54),
            "spike_up",
            8.2,
            "not json: d'x é ",
            "2025-04-05T15:45:00.000001",
        ),
        (5, -5, day(9), "SPIKE_UP", 1, '{"pct_change": -25e-1}', at_minute(0)),
        (-6, 432, day(10), "POLICY_CHANGE", MAX_DECIMAL, None, at_minute(0)),
        (MAX_BIGINT, 1, day(5), "SPIKE_UP", 4, "é" * 40_000, at_minute(0)),
    ),
    schemas.RUN_LOG: named(
        "run_id workflow_name status started_at finished_at",
        (1, "ingest", "OK", "2025-03-01T02:59:59", None),
        (2, "ingest", "SUCCESS", "2025-03-01T03:00", "2025-03-01T03:00:00.000001"),
        (3, "ingest", "WARN", "2025-03-01T04:00", "2025-03-03T04:00"),
        (4, "ingest", "ERROR", "2025-03-01T05:00", "2025-03-01T04:00"),
        (MAX_BIGINT, "Ingest", "success", "2025-03-01T05:00", "2025-03-01T05:00"),
    ),
    schemas.CHECKPOINTS: named(
        "checkpoint_key checkpoint_val",
        ("silver.upsert", "2025-06-11"),
        ("ingest.1", "2025-05-29"),
        ("ingest.2", "2025-05-28"),
        ("ingest.-5", "2015-01-10"),
        ("ingest.5", "2025-07-02"),
        ("ingest.6", "2025-02-30"),
        ("ingest.432", "2025-6-1"),
        ("ingest.0433", "2025-06-01"),
    ),
}
