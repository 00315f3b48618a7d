"""HTTP transport for a dialer JSON API with bearer token authentication."""

import json
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib import error
from urllib import request as web

from pyspark import cloudpickle

from duecall.delivery.transport import Reply, Request

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class HttpTransport:
    """Sends each request over HTTP, with its key in the ``Idempotency-Key`` header.

    Attributes:
        base_url: Base URL of the dialer API.
        paths: Endpoint paths for each operation; a 404 falls back to the next path.
        token: Called on the executor to get the current bearer token, which is never stored.
        timeout: Response timeout in seconds.
    """

    base_url: str
    paths: Mapping[str, Sequence[str]]
    token: Callable[[], str] = field(repr=False)
    timeout: float = 20.0

    def __call__(self, request: Request) -> Reply:
        if not self.paths.get(request.operation):
            raise LookupError(f"No path is configured for {request.operation}")
        for path in self.paths[request.operation]:
            reply = self._exchange(
                f"{self.base_url.rstrip('/')}/{path.lstrip('/')}", request
            )
            if reply.status_code != 404:
                break
        return reply

    def _exchange(self, url: str, request: Request) -> Reply:
        content_type, body = _encode_request_body(request)
        headers = {
            "Accept": "application/json",
            "Content-Type": content_type,
            "Idempotency-Key": request.request_key,
        }
        method = "PUT" if request.operation == "set_weight" else "POST"
        http_request = web.Request(url, body, headers, method=method)
        token = self.token()
        http_request.add_unredirected_header("Authorization", f"Bearer {token}")
        try:
            status, response_body = _send_request(http_request, self.timeout)
        except HTTPException as exc:
            raise ConnectionError("The dialer's answer broke off") from exc
        text = response_body.decode(errors="replace")
        return Reply(status, text.replace(token, "[token]") if token else text)


def _send_request(http_request: web.Request, timeout: float) -> tuple[int, bytes]:
    try:
        response = web.urlopen(http_request, timeout=timeout)
    except error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read()


def _encode_request_body(request: Request) -> tuple[str, bytes]:
    """Return the content type and body: JSON, or multipart with the list, column map and file."""
    if request.content is None:
        return "application/json", request.payload.encode()
    fields = json.loads(request.payload)
    fields.update(fields.pop("colmap", None) or {})
    parts = [
        (
            f'name="{name}"',
            (value if isinstance(value, str) else json.dumps(value)).encode(),
        )
        for name, value in fields.items()
    ]
    file_name = request.file_name.translate({ord(c): f"%{ord(c):02X}" for c in '"\r\n'})
    file_header = f'name="file"; filename="{file_name}"\r\nContent-Type: text/csv'
    parts.append((file_header, request.content))
    # The request key is a hash of the content, so it cannot occur in it and is a safe boundary.
    boundary = request.request_key
    body = b"".join(
        f"--{boundary}\r\nContent-Disposition: form-data; {header}\r\n\r\n".encode()
        + value
        + b"\r\n"
        for header, value in parts
    )
    return (
        f"multipart/form-data; boundary={boundary}",
        body + f"--{boundary}--\r\n".encode(),
    )
