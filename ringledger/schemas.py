"""Explicit schemas for the input tables and the tables maintained by the jobs."""

from collections.abc import Iterable

# Subscriber attributes extracted from a directory export, in their original LDIF casing.
LDIF_ATTRIBUTES = tuple("""
    MSISDN IMSI CSP CSLOC VLRADD PDPCP TICK OBO OBI OBR
    TS11 TS21 TS22 PRBT NAM DCF CAW HOLD CFB CFNRC CFNRY CFU CLIR SOCLIR SOCLIP CLIP CAT
    EpsImeiSv EpsLastUpdateLocationDate EpsLastActivityDate
    EpsAccessRestriction EpsStnSr EpsAutomaticProvisioned
    EpsRoamAllow EpsRoamRestrict EpsRoamingServiceAreaId
    ImsLastActivityDate ImsRoamAllow ImsBarrInd COLP SOCOLP
    EpsIndDefContextId EpsIndMappingContextId EpsProfileId EpsUserIpV4Address IMPI
    CFUT10FNUM CFBTS10FNUM CFNRCTS10FNUM CFNRYTS10FNUM DCFTS10FNUM SCHAR
    """.split())
ATTRIBUTES = tuple(name.lower() for name in LDIF_ATTRIBUTES)


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build a DDL string for columns of the same data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


_RECORD_KEY = "mscid string, cdrtime date, source_file string"
SNAPSHOTS = (
    f"{_RECORD_KEY}, {columns_ddl(ATTRIBUTES, 'string')}, processing_time timestamp_ntz"
)
PORTING_DETAILS = (
    "mnp_date date, msisdn string, prefix string, nprefix string, substype string, "
    "source_file string, processing_time timestamp_ntz"
)
ROUTING_RECORDS = (
    "process_date date, msisdn string, naptrtxt string, source_file string"
)
LDIF_BLOCKS = "file_name string, block_no bigint, body string"
TEXT_LINES = "file_name string, line_no bigint, line_text string"
LOOKUP_LINES = "list_name string, line_no bigint, line_text string"
SWITCH_LOGS = "file_name string, log_text string"
AUDIT_SHEET = (
    "row_no bigint, pc2 string, pc2_status string, pc3 string, pc3_status string, "
    "gt string, gt_status string, gt_node string, gt_comment string"
)
RESERVATION_LOG = (
    "request_id bigint, requested_at timestamp_ntz, request_type string, kind string, "
    "code string, assigned_name string, remark string, requested_by string"
)
VLR_PREFIXES = "rule_no bigint, rule_kind string, vlr_prefix string, rule_label string"

INPUT_TABLES = {
    "udc_snapshots": SNAPSHOTS,
    "ldif_blocks": LDIF_BLOCKS,
    "mnp_details": PORTING_DETAILS,
    "ipw_lines": TEXT_LINES,
    "ipw_records": ROUTING_RECORDS,
    "lookup_lines": LOOKUP_LINES,
    "mml_lines": TEXT_LINES,
    "switch_logs": SWITCH_LOGS,
    "audit_sheet": AUDIT_SHEET,
    "reservation_log": RESERVATION_LOG,
    "vlr_prefixes": VLR_PREFIXES,
}

PORTING_COUNTS = "mnp_date date, prefix string, nprefix string, ported_count bigint"
VOLTE_SUMMARY = (
    "process_date date, total_volte bigint, cnt_healthy bigint, cnt_no_profile bigint, "
    "cnt_wrong_apn bigint, cnt_missing_impi bigint, cnt_not_in_ipw bigint, "
    "cnt_ipw_missing bigint, cnt_ipw_mismatch bigint, excl_no_profile bigint, "
    "excl_not_in_ipw bigint, excl_wrong_apn bigint, excl_missing_impi bigint, "
    "excl_ipw_missing bigint, excl_ipw_mismatch bigint, excl_healthy bigint, "
    "computed_at timestamp_ntz"
)
REPORT_ROWS = (
    "report_date date, line_no int, sheet string, category string, item string, "
    "subscribers bigint, pct double"
)
PROFILE_HISTORY = (
    "mscid string, valid_from date, valid_to date, msisdn string, imsi string, tick string, "
    "pdpcp string, epsprofileid string, epsindmappingcontextid string, closed_on date"
)
DAILY_SKETCHES = "cdrtime date, subscribers binary, volte_subscribers binary"
REGISTER = (
    "row_no bigint, kind string, code string, status string, node string, remark string"
)
REJECTED_TITLES = "row_no bigint, gt string"
RESERVED_REGISTER = f"{REGISTER}, request_id bigint"
STANDING_RESERVATIONS = (
    "kind string, code string, row_no bigint, request_id bigint, requested_at timestamp_ntz, "
    "assigned_name string, remark string, requested_by string, "
    "previous_status string, previous_node string, previous_remark string"
)
CONFIGURED_TITLES = (
    "file_name string, line_no bigint, gt string, node string, gtgnm string, pc_type string, "
    "spc_dec bigint, spc_as_pc string, grp_opc_dec bigint, grp_opc_as_pc string"
)
LOGGED_TITLES = "file_name string, gt string, gtrc string, pc string, node string"
UPLOADS = "source string, file_name string, row_count bigint, uploaded_at timestamp_ntz"

HEADLINE_COUNTS = ("total_subs", "volte_subs", "vowifi_subs", "roaming_subs")
HEADLINES = f"cdrtime date, records bigint, {columns_ddl(HEADLINE_COUNTS, 'bigint')}"
RECORD_FRAGMENTS = f"{_RECORD_KEY}, {columns_ddl(ATTRIBUTES, 'binary')}"
NUMBER_FLAGS = "cdrtime date, msisdn string, records bigint, flags bigint"
CURRENT_PROFILES = (
    "mscid string, first_seen date, last_seen date, source_file string, msisdn string, "
    "imsi string, tick string, pdpcp string, vlradd string"
)
PORTING_ARRIVALS = (
    "mnp_date date, msisdn string, prefix string, nprefix string, substype string, "
    "source_file string, size_bytes bigint"
)
ROUTING_PATTERNS = (
    "process_date date, msisdn string, "
    "sipw_pattern string, kipw_pattern string, yipw_pattern string"
)
ROUTING_ISSUES = "process_date date, msisdn string, status string, nodes_present int"
