"""Small input tables covering many edge cases.

All data is synthetic, including the corrupted text, malformed files and addresses.
"""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

from tests.support import write_table

START = datetime(2026, 3, 1, 23, 55)

CATALOG = [
    {"code": "GRATUIDAD", "kind": "GRATUIDAD"},
    {"code": "FSCU", "kind": "FSCU"},
    {"code": "BECA ÑU", "kind": "BECA"},
    {"code": "B2", "kind": "BECA"},
    {"code": "APORTE", "kind": "OTRO"},
    {"code": "DUDA", "kind": "EN_REVISION"},
]
CODES = [
    "gratuidad",
    " FSCU\t",
    "beca ñu",
    "BECA  ÑU",
    "b2",
    "APORTE\xa0",
    "duda",
    "NUEVO",
    "Ü|X",
    "",
    " ",
    None,
]
NON_NUMBERS = [
    None,
    "",
    " ",
    "S/I",
    "5,8",
    "1d",
    "2f",
    "0x1F",
    "NaN",
    "inf",
    "1e999",
    "٣",
    "1 2",
    "+",
    ".",
]
PROFILE = {
    "NEM": 650,
    "QUINTIL_SE4": 2,
    "COD_DEPE": 3,
    "EDAD": 19,
    "GENERO": 2,
    "NACIONALIDAD": 0,
}
APPLICATION_HEADER = (
    "MRUN;PROCESO;NEM;QUINTIL_SE4;COD_DEPE;GENERO;NACIONALIDAD;FEC_NAC;NOMBRE_COMUNA"
)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all input tables and return the data directory."""
    rng = Random(7)
    cases = labelled_cases(rng)
    tables = {
        "benefit_catalog": CATALOG,
        "applications": make_applications(rng),
        "allocations": make_allocations(rng),
        "raw_files": raw_files(rng),
        "labelled_cases": cases,
        "model_variants": model_variants(),
        "model_scores": model_scores(rng, cases),
        "forest_nodes": forest_nodes(rng),
        "api_requests": api_requests(rng),
        "service_logs": service_logs(rng),
        "monitoring_reports": monitoring_reports(rng),
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        for part in (0, 1):
            write_table(data_dir, name, shuffled[part::2], part)
    return str(data_dir)


def make_applications(rng: Random) -> list[dict]:
    def make_raw_number(*numbers):
        template = rng.choice(
            [
                "{}",
                "{}",
                "{}",
                " {}\xa0",
                "+{}",
                "0{}",
                "{}.0",
                "{}e0",
                "{}.",
                "{}.7",
                "-{}",
            ]
        )
        return (
            rng.choice(NON_NUMBERS)
            if rng.random() < 0.1
            else template.format(rng.choice(numbers))
        )

    rows = [
        {
            "anio": year,
            "mrun": _random_key(rng),
            "proceso": rng.choice(
                [*["GENERAL"] * 8, "general", "GENERAL ", "ESPECIAL", None]
            ),
            "nem": make_raw_number(99, 100, 450, 520, 610, 700, 701),
            "quintil_se4": (
                None if year in (2022, 2023) else make_raw_number(1, 2, 3, 4, 5)
            ),
            "decil_se4": make_raw_number(1, 10),
            "cod_depe": (
                make_raw_number(*range(1, 60))
                if year == 2021
                else make_raw_number(1, 3, 4, 6)
            ),
            "edad": (
                make_raw_number(18)
                if year == 2022
                else make_raw_number(17, 19, 20, 24, 29, 39, 40)
            ),
            "genero": make_raw_number(0, 1, 2),
            "nacionalidad": make_raw_number(0, 0, 1),
            "etnia": make_raw_number(1, 1, 5),
            "nombre_region": rng.choice(
                ["Región de Ñuble", "RegiÃ³n", "Los Ríos Â", "región", None]
            ),
            "nombre_comuna": rng.choice(["Ñuñoa", "nota " * 900 + "Ã", None]),
            rng.choice(["fec_nac", "fec_nac_alu"]): (
                None if year == 2021 else rng.choice(["", "2004-05", None])
            ),
        }
        for year in (2021, 2022, 2023, 2024, 2025)
        for _ in range(150)
    ]
    same_profile_rows = [
        {"anio": 2024, "mrun": f"twin-{i}", "proceso": "GENERAL", "nem": "600"}
        for i in range(3)
    ]
    non_general_rows = [
        {"anio": 2010, "mrun": "1", "proceso": f" otro {i}"} for i in range(25)
    ]
    missing_key_rows = [
        {"anio": 2012, "mrun": " ", "proceso": "GENERAL"},
        {"anio": 2013, "mrun": None},
    ]
    hot_key_rows = [
        {"anio": 2025, "mrun": "999", "proceso": "GENERAL", "genero": "1"}
    ] * 400
    return (
        rows
        + rows[:10]
        + same_profile_rows
        + non_general_rows
        + missing_key_rows
        + hot_key_rows
    )


def make_allocations(rng: Random) -> list[dict]:
    def make_load_timestamp(year):
        return datetime(year + 1, 1, 1) + timedelta(
            microseconds=rng.choice([-(10**13), -(10**12), -1, 0, 10**13])
        )

    return [
        {
            "anio": year,
            "mrun": "7" if rng.random() < 0.33 else _random_key(rng),
            "beneficio_beca_fscu": rng.choice(CODES),
            "loaded_at": (
                datetime(year, 6, 1) if year == 2022 else make_load_timestamp(year)
            ),
        }
        for year in (2005, 2022, 2023, 2024, 2025)
        for _ in range(500)
    ]


def raw_files(rng: Random) -> list[dict]:
    applications = f"{APPLICATION_HEADER}\n1;GENERAL;600;1;2;1;0;x;Ñuñoa\n2;GENERAL;5,8;2.7;6;2;0;x;NA\n3;GENERAL;99\n4;OTRO\n"
    allocations = 'mrun ; Beneficio_Beca_Fscu\r\n\r\n"1";" gratuidad"\r\n\xa02;NUEVO\r\n3;NULL\r\n;FSCU\r\n4;b2'
    file_pairs = [
        (applications.encode("utf-8-sig"), allocations.encode()),
        (
            applications.replace("NA\n", '"a;€ ""b""\r\nc"\n').encode("cp1252"),
            allocations.encode("cp1252"),
        ),
        (
            applications.replace("NA\n", "\x81\x80\n").encode("latin-1"),
            b"MRUN;BENEFICIO_BECA_FSCU",
        ),
        (
            (applications + ";GENERAL\n \t;GENERAL\n")
            .replace("FEC_NAC", "fec_nac_alu")
            .encode(),
            allocations.encode(),
        ),
        (applications.encode().decode("latin-1").encode(), allocations.encode()),
        (applications.encode() + b"5;GENERAL;\xf1\n", allocations.encode()),
        (applications.encode(), b""),
        (b"\xef\xbb\xbf\r\n\n", allocations.encode()),
        ((applications + "5;;;;;;;;;\n").encode(), allocations.encode()),
        ((applications + '5;"open\n6;GENERAL\n').encode(), allocations.encode()),
        (
            (applications + "5;GENERAL;600;9;0.5;-0.5;3\n").encode(),
            allocations.encode(),
        ),
        (
            applications.replace("NEM", "PROMEDIO")
            .replace("FEC_NAC", "NACIDO")
            .encode(),
            b"RUT;BENEFICIO\n1;FSCU\n",
        ),
        (APPLICATION_HEADER.encode(), allocations.encode()),
        (applications.replace("GENERAL", " general").encode(), allocations.encode()),
        ((applications + " 1;GENERAL\n").encode(), allocations.encode()),
        (
            (applications + "1;OTRO\n1;OTRO\n \n")
            .replace("NOMBRE_COMUNA", "NEM")
            .encode(),
            allocations.encode(),
        ),
        (
            (
                applications
                + '5;GENERAL;600;1;1;1;1;5" 7";"'
                + 'long ""note""\n' * 30_000
                + '"x\n'
            ).encode(),
            allocations.encode(),
        ),
    ]
    deliveries = [
        list(zip(["applications", "allocations"], pair)) for pair in file_pairs
    ]
    deliveries.append([("applications", applications.encode())] * 2)
    deliveries.append(
        [*deliveries[0], ("allocations", b"BENEFICIO_BECA_FSCU;MRUN\nFSCU;2\n")]
    )
    deliveries.append(
        [
            *deliveries[0],
            ("applications", f"{APPLICATION_HEADER}\n1;GENERAL\n".encode()),
        ]
    )
    file_ids = count()
    return [
        {
            "file_id": next(file_ids),
            "delivery_id": delivery_id,
            "anio": year,
            "dataset": dataset,
            "file_name": f"{dataset}_{year}.csv",
            "delivered_at": START + timedelta(days=rng.randrange(99)),
            "file_bytes": content,
        }
        for year in (2020, 2024)
        for delivery_id, files in enumerate(deliveries)
        for dataset, content in files
    ]


def labelled_cases(rng: Random) -> list[dict]:
    def make_case(year, region):
        quintile = rng.randint(1, 5)
        return {
            "anio": year,
            "nem": rng.choice(
                [rng.randint(380, 700)] * 12
                + [None, -5, 0, 100, 300, 749, 750, 999, 1000]
            ),
            "quintil_se4": rng.choice([quintile] * 9 + [None]),
            "cod_depe": rng.choice([1, 2, 3, 3, 4, 5, 6] * 20 + [None, 9]),
            "edad": rng.choice(
                [18, 18, 19, rng.randint(14, 45)] * 5 + [None, 60, 61, 90, 91, 100]
            ),
            "genero": rng.choice([1, 2] * 9 + [0, None]),
            "nacionalidad": rng.choice([0] * 200 + [1, 2, year]),
            "etnia": rng.choice([1] * 9 + [10, 2, None, year]),
            "nombre_region": region,
            "nombre_comuna": rng.choice(["a", "A", "a ", "", None]),
            "obtuvo_beneficio": int(rng.random() > quintile / 6),
        }

    rows = [
        make_case(year, region)
        for year in (2023, 2024, 2025)
        for region in ("Norte", "norte", None)
        for _ in range(90)
    ]
    rows += [
        make_case(2025, "only later"),
        make_case(2024, "only earlier"),
        make_case(2024, "tiny"),
        make_case(2025, "tiny"),
    ]
    for year in (2024, 2025):
        rows += [
            {
                **make_case(year, "uniform"),
                "nem": None,
                "edad": rng.choice([18, year - 2006]),
            }
            for _ in range(9)
        ]
        rows += [
            {
                **make_case(year, "one outcome"),
                "obtuvo_beneficio": 1,
                "edad": 18 + 9 * (n == 0),
            }
            for n in range(11)
        ]
    rows += [make_case(2024, "Norte")] * 120
    return [{**row, "case_id": 3 * i - 50} for i, row in enumerate(rows)]


def model_variants() -> list[dict]:
    names = [
        "tree|original_1_6|sin",
        "tree|agrupado_3|sin",
        "tree|agrupado_3|con",
        "line|original_1_6|con",
        "narrow|original_1_6|sin",
        "dummy_constant|N/A|N/A",
    ]
    columns = ("variant_name", "modelo", "cod_depe_mode", "etnia_mode")
    return [dict(zip(columns, [name, *name.split("|")])) for name in names]


def model_scores(rng: Random, cases: list[dict]) -> list[dict]:
    rows = []
    for case in [*cases, {"case_id": -999, "obtuvo_beneficio": 1}]:
        signal = 0.3 * case["obtuvo_beneficio"] + 0.7 * rng.random()
        scores = {
            "tree|original_1_6|sin": round(signal, 2),
            "tree|agrupado_3|sin": round(signal, 2),
            "tree|agrupado_3|con": round(signal**0.5, 1),
            "line|original_1_6|con": rng.choice(
                [signal] * 9 + [None, float("nan"), -0.1, 1.1, 0.0, 1.0]
            ),
            "narrow|original_1_6|sin": 0.1 + signal * 1e-9,
            "dummy_constant|N/A|N/A": 0.0,
            "unlisted": 1 - signal,
            "positives only": signal if case["obtuvo_beneficio"] else None,
        }
        rows += [
            {"case_id": case["case_id"], "variant_name": name, "score": score}
            for name, score in scores.items()
        ]
    return rows + rows[:200] + rows[:1] * 3000


def forest_nodes(
    rng: Random, depths: tuple[int, ...] = (0, 1, 3, 5, 6, 7, 7)
) -> list[dict]:
    """Build trees with repeated features along a path, unreachable leaves and root IDs other than 0."""
    thresholds = {
        "NEM": [100, 450.5, 520, 610, 650],
        "EDAD": [18, 18.5, 24, 60],
        "QUINTIL_SE4": [1.5, 2, 4.5],
    }
    indicators = ["COD_DEPE_1", "COD_DEPE_3", "COD_DEPE_4", "GENERO_1", "GENERO_2"]
    rows = []

    def build_subtree(tree_no, node_ids, depth):
        node = {"tree_no": tree_no, "node_no": next(node_ids), "p1": rng.random()}
        node["missing_left"] = rng.random() < 0.5
        node |= {
            "left_no": -1,
            "right_no": -1,
            "feature": "",
            "threshold": 0.0,
            "cover": float(rng.randint(1, 50)),
        }
        if depth and (depth > 4 or rng.random() < 0.8):
            left = build_subtree(tree_no, node_ids, depth - 1)
            right = build_subtree(tree_no, node_ids, depth - 1)
            feature = rng.choice([*thresholds, *thresholds, *indicators])
            node |= {
                "left_no": left["node_no"],
                "right_no": right["node_no"],
                "cover": left["cover"] + right["cover"],
            }
            node |= {
                "feature": feature,
                "threshold": float(rng.choice(thresholds.get(feature, [0.5]))),
            }
        rows.append(node)
        return node

    for i, depth in enumerate(depths):
        build_subtree(10 * i - 5, count(-3 + i, 2), depth)
    return rows


def make_request_bodies() -> list[str | None]:
    valid = json.dumps(PROFILE)
    values = [
        None,
        True,
        [1],
        {"a": 1},
        "",
        " 2",
        "2 ",
        "2d",
        "NaN",
        "5,5",
        "2",
        "+2.0",
        "2e0",
        2.0,
        2.5,
        -1,
        1e300,
    ]
    return [
        *[
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "{}",
            f"[{valid}]",
            valid[:-1],
            valid + "x",
            valid + valid,
        ],
        *[
            f"{valid},{valid}",
            valid + "]",
            valid.replace('"', "'"),
            f"\n {valid}\t",
            valid.replace("650", "6.5e2"),
        ],
        *[
            valid.replace("NEM", "nem"),
            '{"NEM": 1, ' + valid[1:],
            valid[:-1] + ', "NEM": 1}',
        ],
        valid[:-1] + ', "RUT": null, "É": 1, "a": {"k": 1, "k": 2}, "RUT": 2}',
        *[
            json.dumps({**PROFILE, "GENERO": value, "COD_DEPE": value})
            for value in values
        ],
        *[
            json.dumps({**PROFILE, "NEM": grade})
            for grade in (99.9, 100, "450.5", 700, 700.1)
        ],
        *[json.dumps({**PROFILE, "EDAD": age}) for age in (9, 10, 130, 131)],
    ]


def api_requests(rng: Random) -> list[dict]:
    clients = [
        *[{"forwarded_for": "192.0.2.1", "client_host": "proxy"}] * 3,
        *[{"forwarded_for": "\t192.0.2.1 , 192.0.2.9", "client_host": None}] * 3,
        {"forwarded_for": "", "client_host": "192.0.2.2"},
        {"forwarded_for": " ,192.0.2.3", "client_host": "proxy"},
        {"forwarded_for": None, "client_host": None},
    ]

    def make_valid_body():
        return json.dumps(
            {**PROFILE, "NEM": rng.randint(400, 700), "EDAD": rng.randint(17, 30)}
        )

    bodies = make_request_bodies() * 4 + [make_valid_body() for _ in range(1200)]
    rows = [
        {
            "request_id": request_id,
            "received_at": START
            + timedelta(
                seconds=rng.choice([rng.randrange(960) / 2] * 5 + [30, 200_000])
            ),
            "http_method": "POST",
            "url_path": rng.choice(
                ["/predict"] * 6 + ["/explain"] * 4 + ["/predict/", "/health"]
            ),
            "body": body,
            **rng.choice(clients),
        }
        for request_id, body in enumerate(bodies)
    ]
    return rows + rows[::9] + rows[-1:] * 300


def service_logs(rng: Random) -> list[dict]:
    def make_line(**overrides):
        logged_at = START + timedelta(milliseconds=rng.randrange(9_000_000))
        defaults = {
            "timestamp": logged_at.isoformat(timespec="milliseconds")
            + rng.choice(["Z", "+00:00", ""]),
            "event": rng.choice(
                ["request_completed"] * 8 + ["request_failed", "rate_limit_exceeded"]
            ),
            "path": rng.choice(["/predict", "/predict", "/Predict", ""]),
            "status_code": rng.choice([200] * 8 + [200.0, "200", 429, 422, 500, None]),
            "duration_ms": rng.choice(
                [round(rng.expovariate(0.02), 2)] * 8 + [7, 1e21, "12", None, True, [1]]
            ),
        }
        return json.dumps({**defaults, **overrides})

    lines = [make_line() for _ in range(500)]
    lines += [
        make_line(path=f"/{n}-timed", status_code=200, duration_ms=ms)
        for n in (1, 2, 11, 31)
        for ms in range(n)
    ]
    lines += [
        make_line(path="/never-ok", status_code=500),
        make_line(path=5),
        make_line(path=None),
    ]
    lines.append(make_line(event="logging_initialized"))
    lines += [
        make_line(timestamp=invalid)
        for invalid in (None, 17, "yesterday", "2026-13-01T00:00:00Z")
    ]
    lines += [
        "",
        "worker is ready",
        make_line()[:-9],
        make_line() + " and more",
        f"[{make_line()}]",
    ]
    rows = [{"line_id": line_id, "line": line} for line_id, line in enumerate(lines)]
    return rows + rows[::7] + rows[-5:] + rows[:1] * 200


def monitoring_reports(rng: Random) -> list[dict]:
    def make_report(kind):
        metric_key, details_key = (
            ("psi", "features") if kind == "drift" else ("degradation", "metrics")
        )
        statuses = [
            "stable",
            "stable",
            "watch",
            "high_drift",
            "high_degradation",
            "unknown",
            "Stable",
            None,
        ]
        details = [
            {metric_key: rng.random() / 10**5, "status": rng.choice(statuses)}
            for _ in range(3)
        ]
        details += [{metric_key: None, "status": "watch"}, {metric_key: 0}, {}, None, 5]
        content = {
            "overall_status": rng.choice(statuses),
            f"max_{metric_key}": rng.choice([0, 0.25, 1e-7, None]),
            details_key: rng.choice(
                [dict(zip(["NEM", "a.b", "é|x"], rng.sample(details, 3)))] * 6
                + [{}, None]
            ),
            "notes": [1, 2.0, {"z": "1.0", "y": 9007199254740993}],
        }
        return {name: value for name, value in content.items() if rng.random() < 0.96}

    def make_ci_body(content):
        text = json.dumps(content, sort_keys=True, indent=1, ensure_ascii=False)
        replacements = [
            ("2.0", "2"),
            ("2.0", "0.2e1"),
            ("1e-07", "0.00000010"),
            ('"1.0"', '"1"'),
            ("993", "992"),
        ]
        return rng.choice(
            [
                *[text.replace(*replacement) for replacement in replacements],
                json.dumps({**content, "extra": None, "Notes": 0}),
                json.dumps({**content, "notes": content.get("notes", [])[::-1]}),
                text[:-1],
            ]
        )

    rows = []
    for run_id in range(120):
        for kind in ("drift", "performance"):
            content = make_report(kind)
            release_body = rng.choice(
                [json.dumps(content)] * 30 + ["", "[]", json.dumps(content) + "}"]
            )
            reports = [
                {"origin": "release", "body": release_body},
                {"origin": "ci", "body": make_ci_body(content)},
            ]
            metadata = {
                "run_id": run_id,
                "kind": kind,
                "model_version": f"{kind}-{run_id}",
            }
            rows += [
                {**metadata, **report} for report in reports if rng.random() < 0.95
            ]
    return rows


def _random_key(rng: Random) -> str | None:
    number = rng.randrange(300)
    return rng.choice(
        [f"{number}"] * 14
        + [f"0{number}", f" {number}\t", f"\xa0{number}　", "", "\xa0", None]
    )
