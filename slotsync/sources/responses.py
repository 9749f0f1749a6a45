"""Parse the scheduling service's XML responses into a flat extract."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotsync.functions.sql import literals
from slotsync.functions.text import has_content
from slotsync.operators.columns import (
    aggregate,
    break_codegen_stage,
    create_literal_df,
    with_column_exprs,
    select_columns,
)
from slotsync.operators.joins import attach
from slotsync.schema import SOURCE_ELEMENTS, to_ddl, string_schema
from slotsync.sinks.table import Table
from slotsync.workspace import Workspace

log = logging.getLogger(__name__)

FETCH_STATUS_SCHEMA = {
    "extract_version": "int",
    "complete": "boolean",
    "missing_slices": "string",
    "unanswered_requests": "bigint",
}

_APPOINTMENT_SCHEMA = f"struct<{to_ddl(string_schema(SOURCE_ELEMENTS.values()))}>"
_RESPONSE_SCHEMA = (
    f"struct<Appointments array<struct<AppointmentData array<{_APPOINTMENT_SCHEMA}>>>>"
)

# Spark ignores the root element's name and any content after it. Wrapping the body in an envelope
# makes the root a child element, so extra roots and top-level text can be detected as siblings.
_ENVELOPE_SCHEMA = f"""
    Response array<{_RESPONSE_SCHEMA}>, _other array<string>, _loose array<string>, _corrupt string"""
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "wildcardColName": "_other",
    "valueTag": "_loose",
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
}
_PROLOG_PATTERN = (
    r"\A\uFEFF?(?:<\?xml\s[^>]*\?>)?(?:\s*<!DOCTYPE\s[^>\[]*(?:\[[^\]]*\]\s*)?>)?"
)

# Spark matches element names case-insensitively, so a miscased tag name is doubled to prevent a
# match. The envelope's tag name is doubled too, so that a body cannot close the envelope.
_TAG_NAMES_PATTERN = "|".join(
    ["Response", "Appointments", "AppointmentData", *SOURCE_ELEMENTS.values()]
)
_MISCASED_TAG_PATTERN = rf"(</?+)(?!(?:{_TAG_NAMES_PATTERN})[\s/>])((?i:{_TAG_NAMES_PATTERN}|_envelope))(?=[\s/>])"
_CDATA_PATTERN = r"(?s)(<!\[CDATA\[.*?\]\]>)"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into ``records`` and a ``problem`` code, which is null if it is valid.

    A valid body is well-formed XML with a ``Response`` root. Invalid responses are classified as
    ``empty``, ``malformed`` or ``wrong_root`` and have no records. Only they retain their ``body``.
    Materialize the result before filtering it, or Spark parses the bodies again for the filter.
    """
    body_expr = f"regexp_replace(body, r'{_PROLOG_PATTERN}', '')"
    body_expr = f"regexp_replace({body_expr}, r'(?=<)(?:{_CDATA_PATTERN}|{_MISCASED_TAG_PATTERN})', '$1$2$3$3')"
    wrapped_body = F.expr(f"concat('<_envelope>', {body_expr}, '</_envelope>')")
    parsed = responses.withColumn(
        "_xml", F.from_xml(wrapped_body, _ENVELOPE_SCHEMA, _XML_OPTIONS)
    )
    root_count = (
        "coalesce(array_size(_xml.Response), 0) + coalesce(array_size(_xml._other), 0)"
    )
    classified = with_column_exprs(
        parsed,
        problem=rf"""CASE
            WHEN NOT {has_content("body")} THEN 'empty'
            WHEN _xml._corrupt IS NOT NULL OR {root_count} <> 1
                OR array_join(_xml._loose, '') RLIKE r'\S' THEN 'malformed'
            WHEN _xml.Response IS NULL THEN 'wrong_root' END""",
    )
    record_arrays = "array_compact(get(_xml.Response, 0).Appointments.AppointmentData)"
    return with_column_exprs(
        classified,
        records=f"if(problem IS NULL, flatten({record_arrays}), NULL)",
        body="if(problem IS NULL, NULL, body)",
    ).drop("_xml")


def flatten_records(parsed: DataFrame) -> DataFrame:
    """Return one row per record, numbered within its response. Blank elements become null."""
    records = parsed.selectExpr(
        "response_id", "slice_date", "posexplode(records) AS (at, record)"
    )
    field_exprs = {
        name: f"if({has_content(f'record.{element}')}, record.{element}, NULL)"
        for name, element in SOURCE_ELEMENTS.items()
    }
    return select_columns(
        records,
        "response_id",
        record_num="at + 1",
        slice_date="slice_date",
        **field_exprs,
    )


def get_invalid_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses to quarantine, with their original bodies."""
    return parsed.filter("problem IS NOT NULL").drop("records")


def get_latest_valid_responses(parsed: DataFrame) -> DataFrame:
    """Return the latest valid ``response_id`` for each request, or null if it has none."""
    return aggregate(
        parsed,
        ["request_id"],
        response_id="max(response_id) FILTER (WHERE problem IS NULL)",
    )


def get_recovery_status(parsed: DataFrame) -> DataFrame:
    """Return invalid responses, flagged as ``recovered`` if the request also has a valid one."""
    request_status = select_columns(
        get_latest_valid_responses(parsed),
        "request_id",
        recovered="response_id IS NOT NULL",
    )
    return attach(get_invalid_responses(parsed), request_status, ["request_id"])


class IncompleteFetchError(RuntimeError):
    """Part of the window was not fetched, so missing appointments cannot be treated as deleted."""


@dataclass(frozen=True)
class FetchResult:
    """The parsed records and completeness status of a run's fetch.

    Attributes:
        records: Records from each request's latest valid response.
        unusable: Invalid responses to quarantine.
        missing_slices: Planned slices without a valid response.
        unanswered_requests: Number of requests without a valid response.
    """

    records: DataFrame
    unusable: DataFrame
    missing_slices: list[date]
    unanswered_requests: int

    @property
    def complete(self) -> bool:
        """Whether every slice and every request has a valid response."""
        return not self.missing_slices and not self.unanswered_requests

    @property
    def gaps(self) -> str:
        """A human-readable summary of unanswered requests and missing slices."""
        slices = ", ".join(map(str, self.missing_slices)) or "none"
        return f"unanswered requests: {self.unanswered_requests}; unanswered slices: {slices}"

    def require_complete(self) -> None:
        """Raise ``IncompleteFetchError`` unless the fetch is complete."""
        if not self.complete:
            raise IncompleteFetchError(self.gaps)

    def store(self, extract: Table, statuses: Table) -> None:
        """Overwrite ``extract`` with the records and upsert a status row into ``statuses``.

        The status row is keyed by ``extract_version``. It is written first, so every stored
        extract has one, even an empty extract.
        """
        missing_dates = ",".join(map(str, self.missing_slices))
        status_row = (
            extract.version + 1,
            self.complete,
            missing_dates,
            self.unanswered_requests,
        )
        statuses.upsert(
            create_literal_df(extract.spark, FETCH_STATUS_SCHEMA, [status_row]),
            "extract_version",
        )
        extract.replace(self.records)

    def as_extract(self) -> DataFrame:
        """Return the records with a ``fetch_seq`` ordered by response ID, then record number."""
        fetch_seq_expr = (
            "cast(response_id AS decimal(19, 0)) * 10000000000 + record_num"
        )
        return break_codegen_stage(
            with_column_exprs(self.records, fetch_seq=fetch_seq_expr)
        )


def assemble_fetch(
    responses: DataFrame, slice_dates: Sequence[date], workspace: Workspace
) -> FetchResult:
    """Parse the responses for the planned slices once, and warn if the fetch is incomplete."""
    slice_responses = responses.filter(f"slice_date IN ({literals(slice_dates)})")
    parsed, metrics = workspace.save(
        parse_responses(slice_responses),
        answered_slices="collect_set(if(problem IS NULL, string(slice_date), NULL))",
    )
    latest_responses = get_latest_valid_responses(parsed)
    latest_valid_ids = latest_responses.filter("response_id IS NOT NULL").select(
        "response_id"
    )
    fetch_result = FetchResult(
        records=flatten_records(
            parsed.join(latest_valid_ids, "response_id", "left_semi")
        ),
        unusable=get_invalid_responses(parsed),
        missing_slices=[
            day for day in slice_dates if str(day) not in metrics["answered_slices"]
        ],
        unanswered_requests=latest_responses.filter("response_id IS NULL").count(),
    )
    if not fetch_result.complete:
        log.warning("The fetch is incomplete (%s)", fetch_result.gaps)
    return fetch_result
