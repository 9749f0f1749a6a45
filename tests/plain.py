"""Pure-Python reference implementations of rules that cannot be expressed in SQL."""

import re
from collections.abc import Iterable
from datetime import date
from xml.etree import ElementTree

from slotsync.schema import SOURCE_ELEMENTS


def plain_id(text: str) -> str:
    """Normalize an ID by stripping surrounding whitespace and an all-zero decimal part."""
    return re.sub(r"^(-?[0-9]+)\.0+$", r"\1", text.strip())


def get_response_problem(body: str | None) -> str | None:
    """Return the reason a response body is invalid, or ``None`` if it is valid."""
    if not (body or "").strip():
        return "empty"
    try:
        return None if ElementTree.fromstring(body).tag == "Response" else "wrong_root"
    except ElementTree.ParseError:
        return "malformed"


def parse_records(body: str | None) -> list[tuple]:
    """Parse the source fields of each appointment in a response."""
    if get_response_problem(body):
        return []
    appointments = ElementTree.fromstring(body).iterfind("Appointments/AppointmentData")
    raw_records = (
        [node.findtext(name, "") for name in SOURCE_ELEMENTS.values()]
        for node in appointments
    )
    return [
        tuple(text if text.strip() else None for text in record)
        for record in raw_records
    ]


def build_extract(responses: Iterable[dict], slice_dates: list[date]) -> list[tuple]:
    """Return numbered records from the latest valid response per request in ``slice_dates``."""
    latest_responses = {
        response["request_id"]: response
        for response in sorted(responses, key=lambda response: response["response_id"])
        if response["slice_date"] in slice_dates
        and not get_response_problem(response["body"])
    }
    return [
        (response["response_id"], position, response["slice_date"], *record)
        for response in latest_responses.values()
        for position, record in enumerate(parse_records(response["body"]), start=1)
    ]
