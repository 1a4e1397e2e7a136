"""Code mappings and SQL expressions for classifying subscriber profiles in a snapshot."""

from ringledger.functions.rules import is_blank, is_set, is_in

# Codes from the operator's network plan.
HOME_VLR_PREFIX = "1920117900"
DEFAULT_STNSR_PREFIX = "201100000000"
VALID_APN_MAPPINGS = ("15$2008300586", "15$1008300586")
CIRCUIT_SWITCHED_TICKS = ("190", "201", "203", "205")
WIFI_4G_PROFILES = ("401", "467", "412", "405", "419", "407", "426", "420")
WIFI_5G_PROFILES = ("501", "567", "512", "505", "519", "507", "526", "520")
DATA_5G_PROFILES = tuple(
    "5115 503 554 524 585 536 530 535 511 533 537 531 "
    "540 578 579 580 592 593 594 595 557 5111 5113".split()
)

# Display labels for the voice service, the data profile's first digit, the access restriction,
# the charging class and the call forwarding attributes.
SERVICE_LABELS = {
    "215": "VoLTE",
    "201": "RPT (Call Tone)",
    "203": "RPT + Call Screening",
    "205": "Call Screening",
    "N": "Not Configured",
}
NETWORK_LABELS = {"5": "5G", "4": "4G+", "3": "4G", "1": "3G/2G"}
ACCESS_LABELS = {
    "0": "VoWiFi Enabled",
    "32": "Data Only (No VoWiFi)",
    "128": "All Data Barred",
}
CHARGING_LABELS = {
    "2": "Data SIM",
    "0": "Mobile Internet",
    "5": "Kids 1",
    "6": "Kids 2",
}
FORWARDING_LABELS = {
    "cfut10fnum": "CFU (Unconditional)",
    "cfbts10fnum": "CFB (Busy)",
    "cfnrcts10fnum": "CFNRC (No Reply)",
    "cfnryts10fnum": "CFNRY (No Reply 2)",
    "dcfts10fnum": "DCF (Default)",
}

ACTIVITY_TIME_COLUMNS = (
    "epslastupdatelocationdate",
    "epslastactivitydate",
    "imslastactivitydate",
)

ALWAYS_TRUE = "true"
IS_VOLTE = "tick = '215'"
IS_VOWIFI = "epsaccessrestriction = '0'"
IS_5G = "length(epsprofileid) >= 3 AND left(epsprofileid, 1) IN ('3', '5') AND epsprofileid = pdpcp"
IS_CIRCUIT_SWITCHED_4G = (
    f"{is_in('tick', CIRCUIT_SWITCHED_TICKS)} AND {is_set('epsprofileid')}"
)
IS_CIRCUIT_SWITCHED_2G3G = (
    f"{is_in('tick', CIRCUIT_SWITCHED_TICKS)} AND {is_blank('epsprofileid')}"
)
IS_ON_HOME_NETWORK = f"startswith(vlradd, '{HOME_VLR_PREFIX}')"
IS_ROAMING = f"{is_set('vlradd')} AND NOT {IS_ON_HOME_NETWORK}"
IS_FIXED_LINE = (
    f"{is_blank('vlradd')} AND {is_blank('tick')} AND {is_blank('pdpcp')} "
    "AND length(msisdn) >= 9 AND length(msisdn) <= 11 AND contains(msisdn, '611')"
)
IS_DATA_SIM = (
    f"{is_blank('tick')} AND ({is_set('pdpcp')} OR {is_set('epsinddefcontextid')})"
)
IS_CORPORATE_DATA = f"{is_set('epsinddefcontextid')} AND right(epsinddefcontextid, 2) NOT IN ('37', '00')"
IS_VOLTE_WITHOUT_APN = f"{IS_VOLTE} AND {is_blank('epsinddefcontextid')}"

HAS_VALID_APN_MAPPING = (
    f"coalesce({is_in('epsindmappingcontextid', VALID_APN_MAPPINGS)}, false)"
)
IS_VOLTE_READY = (
    f"({is_set('epsprofileid')} AND {HAS_VALID_APN_MAPPING} AND {is_set('impi')})"
)

# Provisioning faults that break a VoLTE profile, most fundamental first.
NO_PROFILE = "No EPS Profile"
WRONG_APN = "Wrong APN Mapping"
NO_IDENTITY = "No IMS Identity"
DIRECTORY_FAULTS = {
    NO_PROFILE: is_blank("epsprofileid"),
    WRONG_APN: f"NOT {HAS_VALID_APN_MAPPING}",
    NO_IDENTITY: is_blank("impi"),
}

# A static IP address is stored as "context$address"; the context ends with the APN code.
APN_CODE_EXPR = (
    "if(contains(epsuseripv4address, '$'), "
    "right(substring_index(epsuseripv4address, '$', 1), 3), '')"
)
IP_ADDRESS_EXPR = (
    "if(contains(epsuseripv4address, '$'), "
    "substring_index(substring_index(epsuseripv4address, '$', 2), '$', -1), '')"
)
