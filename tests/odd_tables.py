"""Small random tables of edge-case rows. All data is synthetic, and much of it is malformed.

Values are drawn from short lists to produce key collisions, ties and edge cases for every rule.
"""

import base64
import random
from datetime import date, datetime, timedelta

from ringledger.schemas import ATTRIBUTES, LDIF_ATTRIBUTES

NUMBERS = [
    *(f"201{network}0000000{n}" for network in "01259" for n in range(7)),
    *["201199999999"] * 15,
    *("", " 201100000001", "201", "0611000001", "061100000001", "２０１１"),
]
HEALTHY_MAPPING_CONTEXT_IDS = ["15$2008300586", "15$1008300586"]
GLOBAL_TITLES = [
    *(f"20117900000{n}" for n in range(9)),
    "2011790000001",
    "20117900001",
    "201178000001",
]
POINT_CODES = [f"{network}-{n}" for network in (2, 3) for n in (1, 2, 10, 31, 160)]
NODES = [
    "XBSTP1",
    "xbstp1",
    " KRHLR2\t",
    "MSC3",
    "Süd",
    "SÜD",
    "X",
    "",
    "Free to use",
    "2.1",
]
BLANKS = [None, ""]
PROFILE_VALUES = {
    "imsi": [*BLANKS, *(f"0010110{n}" for n in range(400)), *NUMBERS[:8]],
    "tick": [*BLANKS * 2, *["215"] * 8, "190", "201", "203", "205", "242", "N", "215 "],
    "pdpcp": [*BLANKS, "401", "501", "512", "301", "35", "101", "5é1", "9"],
    "epsprofileid": [
        *BLANKS,
        "501",
        "512",
        "301",
        "35",
        "503",
        "5é1",
        "2G/3G",
        *"abcdefgh",
    ],
    "vlradd": [*BLANKS, "19201179001", "192011790", *(f"19{n}5" for n in range(40))],
    "epsaccessrestriction": [*BLANKS, "0", "0", "32", "63", "128", "00"],
    "epsindmappingcontextid": [
        *BLANKS,
        *HEALTHY_MAPPING_CONTEXT_IDS * 9,
        *(f"{n}$1" for n in range(12)),
    ],
    "epsinddefcontextid": [*BLANKS, "537", "500", "586", "0", "37 "],
    "epsuseripv4address": [
        *BLANKS,
        "22145$10.0.0.1",
        "5$a$b",
        "$",
        "145",
        "x$145$y",
        "é€145$",
    ],
    "epsstnsr": [*BLANKS, "201100000000", "20110000000012", "2011"],
    "epsimeisv": [
        *(*BLANKS * 20, "1234567890123401", "1234567890123402", "123", NUMBERS[0]),
        *(f"3500000{n % 2}{n:06}01" for n in range(200)),
    ],
    "imslastactivitydate": [
        *(
            *BLANKS,
            "20251006235959Z",
            "20251007000000Z",
            "20250229000000Z",
            "20250101240000Z",
        ),
        *("20250101000000Z\n", "20250101000060Z", "00000101000000Z", "2025010100000ZZ"),
    ],
    "epslastactivitydate": [*BLANKS, "20251224064800Z", "20251340000000Z", "soon"],
    "impi": [*BLANKS, *["a@ims"] * 6, " ", ": YWJj", 'quote", comma\nand line'],
    "cfut10fnum": [*BLANKS, *NUMBERS],
    "schar": [*BLANKS, "0", "2", "5", "6", "258", " "],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, in random order."""
    rng = random.Random(seed)
    tables = {
        "udc_snapshots": _add_duplicates(rng, _generate_snapshots(rng)),
        "ldif_blocks": _generate_ldif_blocks(rng),
        "mnp_details": _add_duplicates(rng, _generate_porting_details(rng)),
        "ipw_lines": _generate_routing_lines(rng),
        "ipw_records": _add_duplicates(rng, _generate_routing_records(rng)),
        "lookup_lines": _generate_lookup_lines(rng),
        "mml_lines": _generate_mml_lines(rng),
        "switch_logs": [
            (f"log{n}", _generate_switch_log(rng, printouts=3 * n)) for n in range(8)
        ],
        "audit_sheet": _generate_audit_sheet(rng),
        "reservation_log": _add_duplicates(rng, _generate_requests(rng)),
        "vlr_prefixes": _generate_roaming_rules(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _pad_with_whitespace(rng, text):
    return (
        rng.choice(["", "", "", " ", "\t "])
        + text
        + rng.choice(["", "", "", "  ", "\r"])
    )


def _add_line_numbers(rng, file_name, texts):
    line_numbers = sorted(rng.sample([*range(-9, 900), 2**40, 2**62], len(texts)))
    return [(file_name, line_no, text) for line_no, text in zip(line_numbers, texts)]


def _generate_snapshots(rng):
    days = [
        date(2026, 1, 4) - timedelta(days_ago) for days_ago in (0, 1, 2, 4, 7, 8, 10)
    ] * 20
    days += [date(2025, 12, day) for day in range(1, 21, 2)]
    load_times = [None, datetime(2025, 12, 31, 23, 59, 59), datetime(2026, 1, 1)]
    values = PROFILE_VALUES | {"msisdn": NUMBERS}
    rows = []
    for subscription in range(120):
        profile = {
            name: rng.choice(values.get(name, [*BLANKS, *"0011"]))
            for name in ATTRIBUTES
        }
        for day in rng.sample(days, 10):
            changed_column = rng.choice(list(values))
            row = profile | {changed_column: rng.choice(values[changed_column])}
            rows.append(
                (
                    f"m{subscription}",
                    day,
                    rng.choice("AB"),
                    *row.values(),
                    rng.choice(load_times),
                )
            )
    return rows


def _generate_base64(rng):
    text = base64.b64encode(rng.randbytes(rng.choice([0, 1, 2, 3, 7, 9, 40]))).decode()
    return rng.choice(
        [text, text, text, text.rstrip("="), text + "=", f"*{text}é", text + text]
    )


def _generate_subscriber_line(rng):
    subscription = (
        f"{rng.choice(['mscId', 'MSCID', 'mscid=,mscId'])}={rng.choice('aAbcdefg ')}"
    )
    name, value = rng.choice(
        [
            *[("dn", f"serv=x,{subscription}{rng.choice([',ou=x', ''])}")] * 3,
            *[("MSISDN", rng.choice(NUMBERS + [""] * 20))] * 2,
            *[
                (
                    "EpsIndMappingContextId",
                    rng.choice([*HEALTHY_MAPPING_CONTEXT_IDS, "7$1", ""]),
                )
            ]
            * 3,
            *[
                (
                    rng.choice(["SCHAR", "CFUT10FNUM", "DCFTS10FNUM"]),
                    f": {_generate_base64(rng)}",
                )
            ]
            * 3,
            *[
                (
                    rng.choice(LDIF_ATTRIBUTES),
                    rng.choice(["0", "1", "", "a:b", "é\u2028\u00a0"]),
                )
            ]
            * 4,
            ("TICK", rng.choice(["215", "201", ""])),
            (rng.choice(["dn", "DN", "tick", "#TICK", "", "other name"]), "cn=x"),
        ]
    )
    line = f"{_pad_with_whitespace(rng, name)}:{rng.choice(['', ' '])}{value}"
    return rng.choice([line] * 20 + [" ", "\t\r", "", " folded text"])


def _generate_porting_line(rng):
    name, value = rng.choice(
        [
            ("MSISDN", rng.choice(NUMBERS)),
            (
                "NPREFIX",
                rng.choice(["QPM=", "QPI=", "QPE==", "QPQ", "QPM =", "", "=", "a::b"]),
            ),
            (
                rng.choice(["SUBSTYPE", "#MSISDN", "msisdn", "dn"]),
                rng.choice(["3", "", ":4", "x:y"]),
            ),
        ]
    )
    line = f"{_pad_with_whitespace(rng, name)}{rng.choice([':', '::'])}{_pad_with_whitespace(rng, value)}"
    return rng.choice([line] * 20 + [" ", "", "no colon"])


def _generate_ldif_blocks(rng):
    def generate_bodies(generate_line):
        line_endings = rng.choices(["\n", "\r\n"], k=30)
        return [
            eol.join(generate_line(rng) for _ in range(rng.randrange(14)))
            for eol in line_endings
        ]

    subscriber_files = (
        *(
            "UDC_31_202601040541.ldif.gz",
            "UDC 32+é_202601040542.ldif",
            "UDC_20260102.ldif",
        ),
        *("UDC_20251203_resent_20260104.ldif", "UDC_920260104.ldif", "manual.ldif"),
        *(
            "UDC_20260104.ldif.tmp",
            "UDC_20260104.LDIF",
            "mnp_20260104.ldif",
            "MNP.20260104.ldif",
        ),
    )
    porting_files = (
        *(
            "MNP_31_202601040451.ldif",
            "MNP_32_202601040452.ldif.gz",
            "MNP_20260103.ldif",
        ),
        *("MNP_20251201.ldif", "MNP_20250230.ldif", "MNP_manual.ldif"),
    )
    rows = [("UDC_20251231.ldif", 1, "# nothing"), ("MNP_20260102.ldif", 1, "#" * 98)]
    rows += [("MNP_20251212.ldif", 1, "MSISDN: 20110\nNPREFIX: QPI\n".ljust(97, "#"))]
    rows += [("MNP_20251213.ldif", n, "MSISDN: 20110\nNPREFIX: QPI") for n in range(4)]
    for name in subscriber_files:
        rows += _add_line_numbers(rng, name, generate_bodies(_generate_subscriber_line))
    for name in porting_files:
        rows += _add_line_numbers(rng, name, generate_bodies(_generate_porting_line))
    return rows


def _generate_porting_details(rng):
    days = [
        date(2026, 1, 3) - timedelta(days_ago)
        for days_ago in (0, 1, 3, 7, 8, 9, 29, 30)
    ]
    codes = [*["QPM", "QPI", "QPE", "QPQ"] * 4, "QPM=", "qpi", ""]
    loaded_at, rows = datetime(2026, 1, 3), []
    for msisdn in rng.choices(NUMBERS, k=400):
        day = rng.choice(days)
        prefix = rng.choice([msisdn[:4]] * 4 + ["2011"])
        rows.append(
            (day, msisdn, prefix, rng.choice(codes), "", rng.choice("AB"), loaded_at)
        )
    return rows


def _generate_routing_lines(rng):
    def generate_line():
        msisdn = rng.choice([*NUMBERS, "enumDn", "NA", "None"])
        pattern = rng.choice(["!a!"] * 12 + ["!A!", '"b', "", "nan", "<NA>", " "])
        return rng.choice(
            [f"{msisdn}\t{pattern}"] * 9 + [msisdn, "", f"{msisdn}\t{pattern}\t"]
        )

    files = (
        "a_SIPW.txt",
        "b_SIPW.txt",
        "KIPW.txt",
        "a_YIPW.txt",
        "0_yipw.txt",
        "0_YIPW.txt.bak",
    )
    return [
        row
        for name in files
        for row in _add_line_numbers(rng, name, [generate_line() for _ in range(150)])
    ]


def _generate_routing_records(rng):
    days = [date(2025, 12, 19), date(2025, 12, 26), date(2026, 1, 2)]
    patterns = [*["!a!"] * 12, "!A!", "!a! ", "\uffff", "\U0001f600", *BLANKS]
    sources = [*["SIPW", "KIPW", "YIPW"] * 4, "sipw", *BLANKS]
    columns = (days, [*NUMBERS[3:], None], patterns, sources)
    rows = [tuple(map(rng.choice, columns)) for _ in range(800)]
    return rows + [
        (date(2025, 12, 22), None, None, None),
        (days[-1], "2017", "!a!", "other"),
    ]


def _generate_lookup_lines(rng):
    values = [
        *NUMBERS,
        *PROFILE_VALUES["imsi"][2:40],
        "+201100000001",
        "\u00a0201100000001",
    ]
    rows = []
    for name in ("a.txt", "é.csv"):
        rows += _add_line_numbers(
            rng,
            name,
            [_pad_with_whitespace(rng, value) for value in rng.choices(values, k=70)],
        )
    return rows


def _generate_mml_line(rng):
    hex_digits = rng.choice(
        ["1", "0002", "a", "1F", "A0", "0", "", "G1", "7FFFFFFFFFFFFFFF"]
    )
    group_param = f'GTGNM="{_pad_with_whitespace(rng, rng.choice(["G1", "G2", ""]))}"'
    gt_params = [
        f"ADDR=K'{_pad_with_whitespace(rng, rng.choice(GLOBAL_TITLES))}",
        f'SPC="H\'{hex_digits}"',
        group_param,
        "X=\u2028",
    ]
    route_params = [
        f"PFX={rng.choice(['', ' ', 'K1', ' k1 ', '2.1'])}",
        f'RSNAME="{rng.choice(NODES + ["RS_KA"])}"',
    ]
    gt_params, route_params = (
        rng.choice([params, rng.choices(params, k=4)])
        for params in (gt_params, route_params)
    )
    commands = [
        f'ADD SCCPGT:GTNM="{rng.choice(NODES)}", {", ".join(gt_params)};',
        f'ADD SCCPGTG:{group_param}, OPC="H\'{hex_digits}";',
        f"ADD CNACLD:{', '.join(route_params)}",
    ]
    other_lines = [
        "/* MOC = CNACLD */",
        "/*MOC=CNACLDX*/",
        "ADD CNACLD * MOC =",
        "",
        f"// {commands[2]}",
    ]
    return _pad_with_whitespace(
        rng, rng.choice([*commands * 12, *other_lines, commands[0].lower()])
    )


def _generate_mml_lines(rng):
    files = {
        f"export {n}.txt": [_generate_mml_line(rng) for _ in range(1 + 12 * n)]
        for n in range(9)
    }
    files |= dict.fromkeys(["", "_é/a:b*"], ['ADD CNACLD:PFX=1, RSNAME="R"'])
    return [
        row
        for name, lines in files.items()
        for row in _add_line_numbers(rng, name, lines)
    ]


def _generate_switch_log(rng, printouts):
    def generate_line(command):
        routing_case = rng.choice("123456")
        point_code = rng.choice(POINT_CODES)
        names = (*NODES, "OWNSP", "OWNSP OWN", "OWNSP OWNSP", "OWNSP1")
        lines_by_command = {
            "<c7gsp;": [
                f"0 1 4 {rng.choice(GLOBAL_TITLES)} {routing_case}{suffix}"
                for suffix in ("", "x", " 9")
            ],
            "<c7spp:sp=all;": [
                *(f"{point_code} {name}" for name in names),
                f"{point_code}x N",
            ],
        }
        routing_case_lines = [
            *(
                "GTRC PSP",
                "GTRC PRIO",
                "GTRC PRIO",
                "GTRCPRIO PSP",
                "GTRC",
                f"{routing_case} {point_code} NO",
            ),
            *(
                f"{routing_case} {point_code} NO YES 3-2x x3-1",
                f"{routing_case} 1 50 {point_code}x",
                f"2 50 {point_code} 2-2",
            ),
            "1 1 1 1 2-7",
        ]
        text = rng.choice(
            lines_by_command.get(command, routing_case_lines) * 9 + ["", "WEEKEND"]
        )
        return _pad_with_whitespace(rng, text.replace(" ", rng.choice([" ", "  \t"])))

    commands = ["<c7gsp;", "<c7gcp:gtrc=all;", "<c7spp:sp=all;"] * 3 + [
        "<c7gcp:gtrc=1;"
    ]
    lines = []
    for command in rng.choices(commands, k=printouts):
        lines += [
            command,
            *(generate_line(command) for _ in range(12)),
            rng.choice(["END"] * 5 + ["end"]),
        ]
    return rng.choice(["\n", "\r\n"]).join(lines)


def _generate_audit_sheet(rng):
    statuses = [
        *["Not defined", " NOT DEFINED\n"] * 2,
        "not  defined",
        "Defined",
        "STP1",
        *BLANKS,
    ]
    global_titles = [
        *GLOBAL_TITLES,
        "201179000001.0",
        " 0201179000002.50",
        "0.5",
        "1.",
        "-1",
        "1e5",
        "n/a",
        *BLANKS,
    ]
    notes = [*NODES, None, 'FREE TO USE, "now"\nor later', "free  to use"]
    point_codes = [*POINT_CODES[1:-1], " 2-2\t", *BLANKS]
    columns = (
        point_codes,
        statuses,
        point_codes,
        statuses,
        global_titles,
        statuses,
        notes,
        notes,
    )
    return [
        (row_no, *map(rng.choice, columns))
        for row_no in rng.sample(range(-70_000, 400_000), 50)
    ]


def _generate_requests(rng):
    codes = [(kind, code) for kind in ("2-PC", "3-PC") for code in POINT_CODES]
    codes += [("GT", title) for title in GLOBAL_TITLES] + [("gt", GLOBAL_TITLES[0])]
    return [
        (
            request_id,
            datetime(2025, 12, rng.randint(1, 4)),
            rng.choice(["reserve", "reserve", "reserve", "undo", "Undo"]),
            *rng.choice(codes),
            rng.choice(["N1", "N2", " ", *BLANKS]),
            rng.choice(["note", *BLANKS]),
            rng.choice(["user", None]),
        )
        for request_id in range(200)
    ]


def _generate_roaming_rules(rng):
    labels = ["", "Solo", "A - B - C", " - X", *(f"Land{n} - Net" for n in range(20))]
    kinds = ["country", "operator"] * 4 + ["zone"]
    return [
        (rule_no, rng.choice(kinds), f"19{rng.randrange(2, 45)}", rng.choice(labels))
        for rule_no in rng.sample(range(1000), 120)
    ] + [(1000, "country", "", "Elsewhere")]
