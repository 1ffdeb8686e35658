"""Diagnostic export files: documents, routes to relational tables, rejects.

An export file holds one JSON array of documents.  Each body is parsed once
into a variant; documents are its elements, numbered from 0.  A route is a
filter on the request fields plus a projection, so one parsed frame feeds
every target table.  Payloads (``response.data.data``) are polymorphic and
are checked per route: coordinate routes need an object with integer
directions, trouble-code routes need an array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.jsontext import (
    container_kind,
    evaluate_once,
    is_json_integer,
    json_kind_of_text,
    parse_whole,
    read_slowly,
)
from fleetspark.functions.text import page_label
from fleetspark.tables import run_dir, ship_package
from fleetspark.functions.time import parse_wall_clock
from fleetspark.operators.ordered import with_previous, with_prior_max

SUMMARY_PAGE = "/vechile-summary"  # spelled as the diagnostic tool writes it
FAULT_PAGE = "/fault-management"
HARDWARE_PAGE = "hardware-interface"  # compared after the page's first character
COORDINATES_METHOD = "ECU coordinates"
DTC_METHOD = "DTC list"
SCAN_ACTION = "scan ECU"

# Target tables of the batch load, keyed by route.
TARGETS = {
    "summary_requests": "vechicle_summary_base_record",
    "ecu_coordinates": "vechicle_summary_response_coordinates",
    "summary_dtcs": "vechicle_summary_response_dtclist",
    "fault_requests": "fault_management_base_record",
    "fault_scan_dtcs": "fault_management_scan_ecu",
    "fault_clear_dtcs": "fault_management_clear_dtc",
}

BASE_COLUMNS = [
    "createAt", "platform", "user", "vin", "loginAt", "logoutAt", "request_url",
    "request_page", "request_action", "request_dllCallMethod", "request_ecuName",
    "response_data_message",
]
CODE_COLUMNS = ["vin", "ecuName", "diagnosticTroubleCode", "description", "dtcState"]
DIRECTIONS = [
    "directionX", "directionY", "dtdDirectionX2D", "dtdDirectionY2D", "directionX3d", "directionY3d",
]
COORDINATE_COLUMNS = (
    ["vin", "response_url", "response_data_status", "response_data_data_id",
     "response_data_data_ecuName", "response_data_data_ecuStatus"]
    + [f"response_data_data_{d}" for d in DIRECTIONS]
    + ["response_data_message"]
)


def _get(doc: str, path: str, dtype: str = "string") -> Column:
    return F.try_variant_get(F.col(doc), path, dtype)


def _payload_field(name: str, dtype: str = "int") -> Column:
    return F.try_variant_get(F.col("payload"), f"$.{name}", dtype)


def _present(doc: str, path: str) -> Column:
    """The path exists in the document (a JSON null counts as present)."""
    return F.try_variant_get(F.col(doc), path, "variant").isNotNull()


def parse_files(files: DataFrame) -> DataFrame:
    """Each file with the kind of its root value ('invalid' if unparsable) and the elements of an array."""
    ship_package(files.sparkSession)
    parsed = parse_whole(files.select("file_name", "modified_at", "body"), "body", "root")
    first = F.regexp_extract("body", r"^\s*(\S)", 1)
    # Bodies that a variant cannot hold are few; for all others this reads a null.
    parsed = parsed.select("file_name", "modified_at", "root", json_kind_of_text(first, F.col("root")).alias("kind"),
                           read_slowly(F.when(F.col("root").isNull(), F.col("body"))).alias("slow"))
    elements = F.coalesce(F.try_variant_get(F.col("root"), "$", "array<variant>"), F.transform("slow.elements", F.try_parse_json))
    return evaluate_once(parsed, elements=elements).select(
        "file_name", "modified_at", F.coalesce("kind", "slow.kind", F.lit("invalid")).alias("root_kind"), "elements")


def documents(files: DataFrame) -> DataFrame:
    """One row per element of every array body: file_name, modified_at, position, doc (variant)."""
    parsed = parse_files(files).where(F.col("root_kind") == "array")
    return parsed.select(
        "file_name", "modified_at", F.posexplode("elements").alias("position", "doc")
    ).select("file_name", "modified_at", F.col("position").cast("int"), "doc")


def document_fields(docs: DataFrame) -> DataFrame:
    """Documents with the request fields that routing and reports read."""
    return docs.select(
        "*",
        container_kind(F.col("doc")).alias("doc_kind"),
        _get("doc", "$.vin").alias("vin"),
        _get("doc", "$.user").alias("user"),
        _get("doc", "$.createAt").alias("createAt"),
        _get("doc", "$.loginAt").alias("loginAt"),
        _get("doc", "$.logoutAt").alias("logoutAt"),
        _get("doc", "$.request.page").alias("page"),
        _get("doc", "$.request.action").alias("action"),
        _get("doc", "$.request.dllCallMethod").alias("method"),
        _get("doc", "$.request.ecuName").alias("request_ecuName"),
        F.try_variant_get(F.col("doc"), "$.response.data.data", "variant").alias("payload"),
    ).select("*", container_kind(F.col("payload")).alias("payload_kind"))


# --- route predicates -------------------------------------------------------

def route_filter(route: str) -> Column:
    page, method, action = F.col("page"), F.col("method"), F.col("action")
    return {
        "summary_requests": page == SUMMARY_PAGE,
        "ecu_coordinates": (page == SUMMARY_PAGE) & (method == COORDINATES_METHOD),
        "summary_dtcs": (page == SUMMARY_PAGE) & (method == DTC_METHOD),
        "fault_requests": page == FAULT_PAGE,
        "fault_scan_dtcs": (page == FAULT_PAGE) & (action == SCAN_ACTION),
        "fault_clear_dtcs": (page == FAULT_PAGE) & ~action.eqNullSafe(SCAN_ACTION),
        "hardware_requests": F.substring(page, 2, 1_000_000) == HARDWARE_PAGE,
    }[route]


def _coordinate_type_ok() -> Column:
    ok = F.lit(True)
    for name in ["id"] + DIRECTIONS:
        v = F.try_variant_get(F.col("payload"), f"$.{name}", "variant")
        fine = v.isNull() | F.is_variant_null(v) | is_json_integer(v)
        ok = ok & fine
    return ok


def reject_reason(route: str) -> Column:
    """The first failing check of a document on ``route``, or null when accepted."""
    vin_missing = F.col("vin").isNull()
    if route in ("summary_requests", "fault_requests"):
        return F.when(vin_missing, "null_vin")
    if route == "ecu_coordinates":
        return (
            F.when(vin_missing, "null_vin")
            .when(~F.coalesce(F.col("payload_kind") == "object", F.lit(False)), "bad_payload")
            .when(~_coordinate_type_ok(), "bad_type")
        )
    if route in ("summary_dtcs", "fault_scan_dtcs", "fault_clear_dtcs"):
        return F.when(vin_missing, "null_vin").when(
            ~F.coalesce(F.col("payload_kind") == "array", F.lit(False)), "bad_payload"
        )
    if route == "hardware_requests":
        return F.lit(None).cast("string")
    raise ValueError(f"unknown route {route}")


def accepted(fields: DataFrame, route: str) -> DataFrame:
    """Documents of ``route`` that pass its checks."""
    return fields.where(route_filter(route) & reject_reason(route).isNull())


# --- projections ------------------------------------------------------------

def base_record(accepted_docs: DataFrame) -> DataFrame:
    """The 12-column base record with the page label."""
    return accepted_docs.select(
        "createAt",
        _get("doc", "$.platform").alias("platform"),
        "user", "vin", "loginAt", "logoutAt",
        _get("doc", "$.request.url").alias("request_url"),
        page_label(F.col("page")).alias("request_page"),
        F.col("action").alias("request_action"),
        F.col("method").alias("request_dllCallMethod"),
        "request_ecuName",
        _get("doc", "$.response.data.message").alias("response_data_message"),
    )


def coordinates(accepted_docs: DataFrame) -> DataFrame:
    """Typed ECU coordinate rows."""
    p = _payload_field
    return accepted_docs.select(
        "vin",
        _get("doc", "$.response.url").alias("response_url"),
        _get("doc", "$.response.data.status", "int").alias("response_data_status"),
        p("id").alias("response_data_data_id"),
        p("ecuName", "string").alias("response_data_data_ecuName"),
        p("ecuStatus", "string").alias("response_data_data_ecuStatus"),
        *[p(d).alias(f"response_data_data_{d}") for d in DIRECTIONS],
        _get("doc", "$.response.data.message").alias("response_data_message"),
    )


def code_elements(accepted_docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of the payload array: vin from the document, the rest from the element."""
    elements = F.try_variant_get(F.col("payload"), "$", "array<variant>")
    exploded = accepted_docs.select(
        *keep, "vin", F.posexplode(elements).alias("element_index", "e")
    )
    def g(name: str) -> Column:
        return F.try_variant_get(F.col("e"), f"$.{name}", "string")

    return exploded.select(
        *keep, "element_index", "vin",
        g("ecuName").alias("ecuName"),
        g("diagnosticTroubleCode").alias("diagnosticTroubleCode"),
        g("description").alias("description"),
        g("dtcState").alias("dtcState"),
    )


def hardware_record(docs: DataFrame) -> DataFrame:
    """The 19-column hardware-interface record; device fields fall back to response.data.data."""
    def data_field(name: str, dtype: str) -> Column:
        top, deep = f"$.response.data.{name}", f"$.response.data.data.{name}"
        return F.when(_present("doc", top), _get("doc", top, dtype)).otherwise(
            _get("doc", deep, dtype)
        )

    return docs.select(
        "createAt", "user", "loginAt", "logoutAt",
        _get("doc", "$.request.event").alias("request_event"),
        page_label(F.col("page")).alias("request_page"),
        F.col("action").alias("request_action"),
        F.col("method").alias("request_dllCallMethod"),
        _get("doc", "$.response.event").alias("response_event"),
        data_field("user", "string").alias("response_data_user"),
        data_field("loginAt", "string").alias("response_data_loginAt"),
        data_field("isLogin", "boolean").alias("response_data_isLogin"),
        data_field("logoutAt", "string").alias("response_data_logoutAt"),
        data_field("isLogout", "boolean").alias("response_data_isLogout"),
        data_field("status", "int").alias("response_data_status"),
        data_field("message", "string").alias("response_data_message"),
        data_field("error", "boolean").alias("response_data_error"),
        data_field("dllCallMethod", "string").alias("response_data_dllCallMethod"),
        data_field("vciList", "string").alias("response_data_vciList"),
    )


def route(fields: DataFrame, name: str) -> DataFrame:
    """Rows of the table fed by route ``name``."""
    ok = accepted(fields, name)
    if name in ("summary_requests", "fault_requests"):
        return base_record(ok)
    if name == "ecu_coordinates":
        return coordinates(ok)
    if name in ("summary_dtcs", "fault_scan_dtcs", "fault_clear_dtcs"):
        return code_elements(ok).select(*CODE_COLUMNS)
    if name == "hardware_requests":
        return hardware_record(ok)
    raise ValueError(f"unknown route {name}")


def rejects(files: DataFrame, fields: DataFrame) -> DataFrame:
    """Refused files (not_json, not_array) and refused (document, route) pairs."""
    parsed = parse_files(files)
    file_level = parsed.where(F.col("root_kind") != "array").select(
        "file_name",
        F.lit(None).cast("int").alias("position"),
        F.lit("file").alias("route"),
        F.when(F.col("root_kind") == "invalid", "not_json").otherwise("not_array").alias("reason"),
    )
    refused = F.array(*(
        F.struct(F.lit(r).alias("route"), F.when(route_filter(r), reject_reason(r)).alias("reason")) for r in TARGETS))
    doc_level = fields.select("file_name", "position", F.inline(refused)).where(F.col("reason").isNotNull())
    return file_level.unionByName(doc_level)


# --- inventory and reports --------------------------------------------------

def file_inventory(files: DataFrame) -> DataFrame:
    """Parse status, root kind and (distinct) document counts of every file."""
    parsed, elements = parse_files(files), F.col("elements")
    is_array = F.col("root_kind") == "array"
    return parsed.select(
        "file_name", "modified_at", F.col("root_kind").alias("root"),
        F.when(is_array, F.size(elements)).cast("int").alias("documents"),
        F.when(
            is_array, F.size(F.array_distinct(F.transform(elements, lambda e: F.to_json(e))))
        ).cast("int").alias("distinct_documents"),
    )


def doc_time(column: str = "createAt") -> Column:
    return parse_wall_clock(F.col(column))


def daily_activity(fields: DataFrame) -> DataFrame:
    """Documents, vehicles and error responses per day and page."""
    status = F.try_variant_get(F.col("doc"), "$.response.data.status", "variant")
    present = status.isNotNull() & ~F.is_variant_null(status)
    is_ok = F.try_variant_get(F.col("doc"), "$.response.data.status", "double") == 200
    error = present & ~F.coalesce(is_ok, F.lit(False))
    return (
        fields.where(F.col("doc_kind") == "object")
        .groupBy(F.to_date(doc_time()).alias("day"), "page")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("vin").alias("vehicles"),
            F.count_if(error).alias("errors"),
        )
    )


def daily_documents(fields: DataFrame) -> DataFrame:
    """Documents and trouble-code reports per written day."""
    return fields.groupBy(F.to_date(doc_time()).alias("day")).agg(
        F.count_if(F.col("doc_kind") == "object").alias("documents"),
        F.sum(F.when(_reports_codes(), F.size(listed_codes()))).alias("dtc_reports"))


def daily_codes(fields: DataFrame) -> DataFrame:
    """Reports of each trouble code per vehicle and written day."""
    codes = fields.where(_reports_codes()).select(
        "vin", F.to_date(doc_time()).alias("day"), F.explode(listed_codes()).alias("diagnosticTroubleCode"))
    return codes.groupBy("vin", "diagnosticTroubleCode", "day").agg(F.count(F.lit(1)).alias("reports"))


def reported_codes(fields: DataFrame) -> DataFrame:
    """Every reported code with the ECU that the request named and the time of its document."""
    return fields.where(_reports_codes()).select(
        "vin", F.col("request_ecuName").alias("ecuName"), F.explode(listed_codes()).alias("diagnosticTroubleCode"), doc_time().alias("at"))


def code_reports(fields: DataFrame) -> DataFrame:
    """Code rows of vehicle-summary DTC lists and fault scans, null codes left out."""
    return code_elements(fields.where(_reports_codes())).where(F.col("diagnosticTroubleCode").isNotNull())


def _reports_codes() -> Column:
    """Documents accepted as a vehicle-summary DTC list or a fault scan."""
    lists, scans = (route_filter(r) & reject_reason(r).isNull() for r in ("summary_dtcs", "fault_scan_dtcs"))
    return lists | scans


def dtc_frequency(fields: DataFrame) -> DataFrame:
    return code_reports(fields).groupBy("diagnosticTroubleCode", "dtcState").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("vin").alias("vehicles"),
        F.count_distinct("ecuName").alias("ecus"),
    )


def top_dtc_codes(fields: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` codes seen on most distinct vehicles, ties by code."""
    ranked = (
        code_reports(fields)
        .groupBy("diagnosticTroubleCode")
        .agg(F.count_distinct("vin").alias("vehicles"))
        .orderBy(F.desc("vehicles"), F.asc("diagnosticTroubleCode"))
        .limit(n)
    )
    # At most n rows remain, so this window is tiny.
    w = Window.orderBy(F.desc("vehicles"), F.asc("diagnosticTroubleCode"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "diagnosticTroubleCode", "vehicles"
    )


def ecu_fault_rate(fields: DataFrame) -> DataFrame:
    """Share of vehicle-summary DTC scans per request ECU that report a real code."""
    elements = F.try_variant_get(F.col("payload"), "$", "array<variant>")
    has_code = F.exists(
        elements,
        lambda e: F.try_variant_get(e, "$.diagnosticTroubleCode", "string").isNotNull(),
    )
    return (
        accepted(fields, "summary_dtcs")
        .groupBy(F.col("request_ecuName").alias("ecuName"))
        .agg(F.count(F.lit(1)).alias("scans"), F.count_if(has_code).alias("with_fault"))
        .select("*", (F.col("with_fault") / F.col("scans")).cast("double").alias("fault_share"))
    )


def technician_sessions(fields: DataFrame) -> DataFrame:
    """Per (user, loginAt): login time, first and last document, logout and counts."""
    return (
        fields.where(
            (F.col("doc_kind") == "object")
            & F.col("user").isNotNull()
            & F.col("loginAt").isNotNull()
        )
        .groupBy("user", "loginAt")
        .agg(
            F.first(doc_time("loginAt")).alias("login_at"),
            F.min(doc_time("createAt")).alias("first_at"),
            F.max(doc_time("createAt")).alias("last_at"),
            F.max(doc_time("logoutAt")).alias("logout_at"),
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("vin").alias("vehicles"),
        )
    )


def doc_order() -> list[Column]:
    """Documents in time order (unreadable times first), then file and position."""
    return [F.col("at").asc_nulls_first(), F.col("file_name").asc(), F.col("position").asc()]


def latest_ecu_status(fields: DataFrame) -> DataFrame:
    """Last accepted coordinate document of each (vin, ECU) in document order, with that order as ``ord``."""
    ok = accepted(fields, "ecu_coordinates").select("*", doc_time().alias("at"))
    p = _payload_field
    rows = ok.select(
        "vin",
        p("ecuName", "string").alias("ecuName"),
        F.struct(
            F.col("at"), F.col("file_name"), F.col("position"),
        ).alias("ord"),
        F.struct(
            p("ecuStatus", "string").alias("ecuStatus"),
            *[p(d).alias(d) for d in DIRECTIONS],
            _get("doc", "$.response.data.status", "int").alias("status"),
            F.col("at").alias("as_of"),
        ).alias("v"),
    )
    latest = rows.groupBy("vin", "ecuName").agg(F.max_by("v", "ord").alias("v"), F.max("ord").alias("ord"))
    return latest.select("vin", "ecuName", "v.*", "ord")


def code_documents(fields: DataFrame) -> DataFrame:
    """Documents accepted by any trouble-code route, with their time."""
    cond = F.lit(False)
    for r in ("summary_dtcs", "fault_scan_dtcs", "fault_clear_dtcs"):
        cond = cond | (route_filter(r) & reject_reason(r).isNull())
    return fields.where(cond).select("*", doc_time().alias("at"))


def current_codes(fields: DataFrame) -> DataFrame:
    """Codes of the last code list received for each (vin, request ECU), with its order as ``ord``.

    A list without codes gives one row with a null code, which tells a merge that
    the codes of earlier lists are gone.
    """
    last = code_documents(fields).groupBy("vin", F.col("request_ecuName").alias("ecuName")).agg(
        F.max(F.struct("at", "file_name", "position")).alias("ord"),
        F.max_by("payload", F.struct("at", "file_name", "position")).alias("payload"),
    )
    names = ("diagnosticTroubleCode", "description", "dtcState")
    elements = F.transform(
        F.try_variant_get(F.col("payload"), "$", "array<variant>"),
        lambda e, i: F.struct(i.alias("i"), *(F.try_variant_get(e, f"$.{n}", "string").alias(n) for n in names)),
    )
    codes = last.select(
        "vin", "ecuName", "ord", F.explode_outer(F.filter(elements, lambda e: e["diagnosticTroubleCode"].isNotNull())).alias("e"))
    first = codes.groupBy("vin", "ecuName", "ord", "e.diagnosticTroubleCode").agg(
        F.min_by(F.struct("e.description", "e.dtcState"), "e.i").alias("f"))
    return first.select(
        "vin", "ecuName", "diagnosticTroubleCode", "f.description", "f.dtcState", F.col("ord.at").alias("as_of"), "ord")


def _is_scan() -> Column:
    return (F.col("page") == FAULT_PAGE) & F.col("action").eqNullSafe(SCAN_ACTION)


def listed_codes() -> Column:
    """Non-null trouble codes in the payload of a document; none where it is no array."""
    found = F.transform(
        F.try_variant_get(F.col("payload"), "$", "array<variant>"),
        lambda e: F.try_variant_get(e, "$.diagnosticTroubleCode", "string"))
    return F.coalesce(F.filter(found, lambda c: c.isNotNull()), F.array().cast("array<string>"))


def code_lists(fields: DataFrame) -> DataFrame:
    """Fault-management documents and vehicle-summary code lists, each with the codes that it lists.

    ``ord`` is the document order.  The rows are written to the shared folder, so that files
    are parsed once however often the rows are read.
    """
    summary = route_filter("summary_dtcs") & reject_reason("summary_dtcs").isNull()
    rows = fields.where(F.col("vin").isNotNull() & ((F.col("page") == FAULT_PAGE) | summary)).select(
        "vin", F.col("request_ecuName").alias("ecuName"), F.struct(doc_time().alias("at"), "file_name", "position").alias("ord"),
        (F.col("page") == FAULT_PAGE).alias("fault"), _is_scan().alias("scan"),
        F.coalesce(F.col("payload_kind") == "array", F.lit(False)).alias("listed"), listed_codes().alias("codes"))
    path = run_dir(fields.sparkSession, "code-lists")
    rows.select("*", F.unix_date(F.to_date("ord.at")).alias("day")).write.parquet(path)
    return fields.sparkSession.read.parquet(path)


def code_removals(lists: DataFrame, block_ticks="auto") -> DataFrame:
    """Codes present in a fault scan and absent from the clear response that follows it.

    For each (vin, request ECU), fault-management documents are taken in document order; a
    clear whose previous document is a scan is paired with it.  ``scanned`` and ``removed``
    are the places of both in that order.
    """
    fault = lists.where("fault").select("*", F.struct("scan", "codes", "ord").alias("doc"))
    pairs = with_previous(fault, ["vin", "ecuName"], ["day", "ord"], ["doc"], tick="day", block_ticks=block_ticks)
    before = F.col("__p1_doc")
    return pairs.where(~F.col("scan") & F.col("listed") & F.coalesce(before["scan"], F.lit(False))).select(
        "vin", "ecuName", F.explode(F.array_except(before["codes"], F.col("codes"))).alias("diagnosticTroubleCode"),
        before["ord"].alias("scanned"), F.col("ord").alias("removed"), "day")


def cleared_codes(fields: DataFrame, block_ticks="auto") -> DataFrame:
    """Distinct removals of trouble codes, with the times of the scan and of the clear."""
    return code_removals(code_lists(fields), block_ticks).select(
        "vin", "ecuName", "diagnosticTroubleCode", F.col("scanned.at").alias("scanned_at"), F.col("removed.at").alias("cleared_at"),
    ).distinct()


CODE_KEYS = ["vin", "ecuName", "diagnosticTroubleCode"]


def _reports_and_removals(fields: DataFrame, block_ticks="auto") -> DataFrame:
    """Every report and removal of each code of a vehicle's ECU, with its place in ``reported`` or ``removed``.

    ``__prior_max`` is the place of the last removal before it.
    """
    keys = CODE_KEYS
    lists = code_lists(fields)
    reports = lists.where("scan or not fault").select(
        *keys[:2], F.explode("codes").alias(keys[2]), "day", "ord", F.col("ord").alias("reported"))
    removals = code_removals(lists, block_ticks).select(*keys, "day", F.col("removed").alias("ord"), "removed")
    history = reports.unionByName(removals, allowMissingColumns=True)
    return with_prior_max(
        history, keys, [F.col("day").asc_nulls_first(), F.col("ord").asc()], "removed", "day", block_ticks, auto_block=7)


def resolution_times(fields: DataFrame, block_ticks="auto") -> DataFrame:
    """How long each code of a vehicle's ECU stood from its first report to its removal.

    A code that returns after a removal starts anew; codes that were never removed are left out.
    """
    keys, history = CODE_KEYS, _reports_and_removals(fields, block_ticks)
    # Reports belong to the first removal after them: all of these rows share the removal before.
    spans = history.groupBy(*keys, "__prior_max").agg(F.min("reported").alias("reported"), F.max("removed").alias("removed"))
    since, until = F.col("reported.at"), F.col("removed.at")
    return spans.where("removed is not null").select(
        *keys, since.alias("first_reported_at"), until.alias("cleared_at"),
        (until - since).cast("interval second").cast("bigint").alias("resolution_seconds")).distinct()


def recurrences(fields: DataFrame, block_ticks="auto") -> DataFrame:
    """Per ECU, how many removals of trouble codes were followed by a new report of the code, and how soon.

    The median counts days of 86,400 seconds between readable times only.
    """
    history = _reports_and_removals(fields, block_ticks)
    # A removal and the reports up to the next one share its place.
    removals = history.withColumn("removal", F.coalesce("removed", "__prior_max")).where("removal is not null").groupBy(
        *CODE_KEYS, "removal").agg(F.min("reported").alias("back"))
    returned = F.col("back").isNotNull()
    days = (F.col("back.at") - F.col("removal.at")).cast("interval second").cast("bigint") / 86_400
    return removals.groupBy("ecuName").agg(
        F.count(F.lit(1)).alias("removals"), F.count_if(returned).alias("returned"),
        F.avg(returned.cast("double")).alias("return_share"),
        F.count_distinct(F.when(returned, F.col("vin"))).alias("vehicles"), F.percentile(days, F.lit(0.5)).alias("median_days"))


def status_reports(fields: DataFrame) -> DataFrame:
    """Every reported ECU status with its document's time and place."""
    return accepted(fields, "ecu_coordinates").select(
        "vin", _payload_field("ecuName", "string").alias("ecuName"), _payload_field("ecuStatus", "string").alias("ecuStatus"),
        doc_time().alias("at"), "file_name", "position")


def status_periods(reports: DataFrame, block_ticks="auto") -> DataFrame:
    """Periods in which successive reports of a vehicle's ECU show the same status, numbered from 1."""
    keys, order = ["vin", "ecuName"], ["day", "at", "file_name", "position"]
    dated = reports.withColumn("day", F.unix_date(F.to_date("at"))).withColumn("ord", F.struct("at", "file_name", "position"))
    seen = with_previous(dated, keys, order, ["ecuStatus"], tick="day", block_ticks=block_ticks)
    opens = F.col("__first") | ~F.col("ecuStatus").eqNullSafe(F.col("__p1_ecuStatus"))
    opened = seen.select(*keys, "ecuStatus", "day", "ord", F.when(opens, F.col("ord")).alias("start"))
    opened = with_prior_max(
        opened, keys, [F.col("day").asc_nulls_first(), F.col("ord").asc()], "start", "day", block_ticks, auto_block=7)
    periods = opened.groupBy(*keys, F.coalesce("start", "__prior_max").alias("start")).agg(
        F.first("ecuStatus").alias("ecuStatus"), F.count(F.lit(1)).alias("documents"))
    in_time = Window.partitionBy(*keys).orderBy("start")
    following = F.lead("start").over(in_time)
    return periods.select(
        *keys, F.row_number().over(in_time).cast("bigint").alias("version"), "ecuStatus", F.col("start.at").alias("valid_from"),
        following["at"].alias("valid_to"), following.isNull().alias("current"), "documents")


def route_documents(fields: DataFrame, routes=None) -> dict[str, DataFrame]:
    """Fan one parsed input out to one table per route (persist ``fields`` when writing several)."""
    routes = routes or list(TARGETS) + ["hardware_requests"]
    return {name: route(fields, name) for name in routes}


def code_history(fields: DataFrame) -> DataFrame:
    """History of every trouble code per vehicle and ECU across scans.

    Input rows are the codes of vehicle-summary DTC lists and fault scans
    (null codes left out), each with its document's time.  One row per
    (vin, element ecuName, code): first and last report time, number of
    reports and the distinct states seen, sorted.
    """
    docs = fields.where(_reports_codes()).select("*", doc_time().alias("at"))
    rows = code_elements(docs, keep=["at"]).where(F.col("diagnosticTroubleCode").isNotNull())
    return rows.groupBy("vin", "ecuName", "diagnosticTroubleCode").agg(
        F.min("at").alias("first_reported_at"),
        F.max("at").alias("last_reported_at"),
        F.count(F.lit(1)).alias("reports"),
        F.sort_array(F.collect_set("dtcState")).alias("states"),
    )
