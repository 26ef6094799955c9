"""Test the HTTP and JDBC connectors without a server, using stub responses and an embedded database."""

from email.message import Message
from io import BytesIO
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest
from seriesmart.schemas import MART
from seriesmart.sources.transports import http_get
from tests.awkward import URL
from tests.support import day, table


def test_http_get_decodes_response_using_charset():
    headers = Message()
    headers["Content-Type"] = "application/json; charset=latin-1"
    response = addinfourl(BytesIO("é".encode("latin-1")), headers, URL, 200)
    assert http_get(URL, open_url=lambda request, timeout: response) == (200, "é")


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (HTTPError(URL, 429, "", Message(), BytesIO(b"slow down")), (429, "slow down")),
        (URLError("no such host"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_does_not_raise_on_request_failure(error, expected):
    def raise_error(request, timeout):
        raise error

    assert http_get(URL, open_url=raise_error) == expected


def test_http_get_rejects_non_http_urls():
    assert http_get(f"file://{__file__}") == (None, None)
