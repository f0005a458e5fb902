"""One HTTP exchange, for use inside tasks."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from http.client import HTTPException
from typing import NamedTuple

USER_AGENT = "newsloom/0.1"

# What can go wrong in an exchange without the program being at fault.
NETWORK_ERRORS = (OSError, HTTPException, ValueError)


class Request(NamedTuple):
    """A GET, or a POST if it has a body."""

    url: str
    timeout_s: float
    body: bytes | None = None
    headers: Mapping[str, str] | None = None


class Response(NamedTuple):
    """A server's answer, whatever its status."""

    status: int
    body: bytes


class HttpStatusError(OSError):
    """A server answered with an error ``status``."""

    def __init__(self, response: Response) -> None:
        super().__init__(f"{response.status} {response.body.decode(errors='replace')}")
        self.status = response.status


Exchange = Callable[[Request], Response]


def exchange(request: Request) -> Response:
    """Send a request over the network. A server that trickles its answer still times out."""
    if urllib.parse.urlsplit(request.url).scheme not in ("http", "https"):
        raise ValueError(f"not an HTTP address: {request.url}")
    address = urllib.parse.quote(request.url, safe="%/:?#[]@!$&'()*+,;=")
    outgoing = urllib.request.Request(address, request.body, {"User-Agent": USER_AGENT})
    for name, value in (request.headers or {}).items():
        # Credentials must not follow a redirect to another host.
        outgoing.add_unredirected_header(name, value)

    deadline = time.monotonic() + request.timeout_s
    try:
        with urllib.request.urlopen(outgoing, timeout=request.timeout_s) as answer:
            body = bytearray()
            while piece := answer.read1():
                body += piece
                if time.monotonic() > deadline:
                    raise TimeoutError(
                        f"no complete answer within {request.timeout_s} s"
                    )
            return Response(answer.status, bytes(body))
    except urllib.error.HTTPError as refusal:
        return Response(refusal.code, refusal.read())


def post(send: Exchange, request: Request, api_key: str = "") -> bytes:
    """Post with a bearer key and return the answer. A refusal raises, with the server's words."""
    authorization = {"Authorization": f"Bearer {api_key}"} if api_key else {}
    response = send(
        request._replace(headers={**(request.headers or {}), **authorization})
    )
    if response.status >= 300:
        raise HttpStatusError(response)
    return response.body
