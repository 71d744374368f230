"""Small input tables covering edge cases. All ICU stays, files and data errors are synthetic."""

import math
import random
from datetime import datetime, timedelta

from stayrisk.operators.features import max_feature_names
from stayrisk.variables import SERIES_VARIABLES, STATIC_VARIABLES

N_LISTED_RECORDS = 150
N_HOLDOUT_RECORDS = 25
LONG_STAY_ID = 7
UNLISTED_STAY_IDS = (900, 999_999_999_999_999_999)

BOM = "\N{BYTE ORDER MARK}"
ARABIC_ONE = "\N{ARABIC-INDIC DIGIT ONE}"
START = datetime(2024, 1, 25)
# This timestamp falls in a DST gap, so it does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 0, 30)

EDGE_CASE_READINGS = (None, math.nan, math.inf, -math.inf, -1.0, -1.0, -1.5, 0.0, -0.0)
EDGE_CASE_TIMES = (
    None,
    "",
    "24:00",
    "23:59",
    "48:00",
    "48:01",
    "06:00",
    "6:01",
    "0012:00",
    "9999:59",
    "10000:00",
    "12:60",
    "12:5",
    " 12:00",
    "30:00\n",
    "-1:00",
    "1:00:00",
    f"{ARABIC_ONE}:00",
)
EDGE_CASE_NAMES = (
    None,
    "",
    "hr",
    "HR ",
    "max_HR",
    "Weight",
    "Age",
    "Pulsé",
    "a`b'c.d",
    "x" * 5000,
)


def make_edge_case_tables():
    """Return deterministic rows for every input table, keyed by table name."""
    rng = random.Random(2024)
    risk_by_id = {
        record_id: rng.gauss(0, 1)
        for record_id in (*range(N_LISTED_RECORDS), *UNLISTED_STAY_IDS)
    }
    return {
        "measurements": _make_measurements(rng, risk_by_id),
        "outcomes": _outcomes(rng, risk_by_id),
        "variable_catalog": [(name, "static") for name in STATIC_VARIABLES]
        + [(name, "timeseries") for name in SERIES_VARIABLES],
        "log_files": _make_log_files(rng),
        "label_lines": _make_label_lines(rng),
        "outside_scores": _make_external_scores(rng, risk_by_id),
        "submission_lines": _make_submission_lines(rng),
        **_make_saved_models(rng),
    }


def _maybe_edge_case(rng, probability, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_measurements(rng, risk_by_id):
    # Cholesterol is never measured and Mg is constant.
    measured_variables = [name for name in SERIES_VARIABLES if name != "Cholesterol"]
    rows = []
    for record_id, risk in risk_by_id.items():
        if record_id % 29 == 3:
            continue
        static_readings = [
            ("Age", round(60 + 12 * risk)),
            ("Gender", rng.randint(0, 1)),
            ("Height", rng.randint(150, 200)),
            ("ICUType", _maybe_edge_case(rng, 0.1, (0, 2.5, 5), rng.randint(1, 4))),
            ("Weight", rng.randint(45, 130)),
        ]
        rng.shuffle(static_readings)
        n_readings = {LONG_STAY_ID: 3500, 11: 0}.get(record_id, rng.randint(1, 90))
        names = rng.choices(
            ["HR", "Temp"] if record_id == LONG_STAY_ID else measured_variables,
            k=n_readings,
        )
        series_readings = [
            (n, 2 if n == "Mg" else round(rng.gauss(50 + 4 * risk, 9), 1))
            for n in names
        ]
        admitted_at = START + timedelta(hours=rng.randint(0, 1100))
        last_hour = rng.choice((20, 47, 47))
        for index, (name, reading) in enumerate(static_readings + series_readings):
            hour = 0 if index < 5 else rng.randint(0, last_hour)
            loaded_at = admitted_at + timedelta(
                hours=hour + _maybe_edge_case(rng, 0.1, (30, 800), 0)
            )
            row = (
                record_id,
                index if index < 20 else index * 7 + (2**40 if index > 80 else 0),
                _maybe_edge_case(
                    rng, 0.15, EDGE_CASE_TIMES, f"{hour:02}:{rng.randint(0, 59):02}"
                ),
                _maybe_edge_case(rng, 0.06, (*EDGE_CASE_NAMES, "HR"), name),
                _maybe_edge_case(
                    rng,
                    0.1,
                    (-1.0,) if name == "Mg" else EDGE_CASE_READINGS,
                    float(reading),
                ),
                _maybe_edge_case(rng, 0.01, (DST_GAP_TIMESTAMP,), loaded_at),
            )
            rows += [row] * _maybe_edge_case(rng, 0.08, (0, 2, 3), 1)
    rng.shuffle(rows)
    return rows


def _outcomes(rng, risk_by_id):
    def sample_outcome(record_id):
        died = risk_by_id[record_id] + rng.gauss(0, 1) > 0.7
        return _maybe_edge_case(rng, 0.08, (None, 0, 2), 1 if died else -1)

    positions = rng.sample(
        [*range(-50, 5000), *range(2**60, 2**60 + 900)], N_LISTED_RECORDS
    )
    return [
        (key, position, sample_outcome(key), sample_outcome(key))
        for key, position in enumerate(positions)
    ]


def _make_log_files(rng):
    header = "Time,Variable,Value"
    edge_case_lines = (
        "",
        "",
        " ",
        ",,",
        "01:00,HR",
        "01:00,HR,70,again",
        "01:00,HR,",
        "01:00,,5",
        ",HR,-1",
        "01:00,HR,1e3",
        "01:00,HR,+5",
        "01:00,HR,.5",
        "01:00,HR,5.",
        "01:00,HR, 5",
        "01:00,HR,NaN",
        '"01:00","HR",61',
        "01:00,H\rR,62",
        f"01:00,HR,{ARABIC_ONE}",
        "02:00,Temp,-007.50",
        header,
        "01:00," + "x" * 20_000 + ",1",
    )

    def make_content():
        static_lines = [
            f"00:00,{name},{rng.randint(1, 4)}" for name in STATIC_VARIABLES
        ]
        series_lines = [
            f"{hour}:00,{rng.choice(SERIES_VARIABLES)},{rng.randint(1, 99)}.5"
            for hour in range(30)
        ]
        lines = [
            _maybe_edge_case(rng, 0.15, edge_case_lines, line)
            for line in static_lines + series_lines
        ]
        newline = rng.choice(("\n", "\r\n"))
        return (
            rng.choice(("", "", BOM))
            + newline.join([header, *lines])
            + rng.choice(("", newline))
        )

    files = [
        (f"{record_id}.csv", make_content())
        for record_id in rng.choices(range(130, 190), k=110)
    ]
    files += [
        (f"00{LONG_STAY_ID}.csv", make_content()),
        ("1.csv", header),
        ("2.csv", f"{header}\nbad\n"),
    ]
    invalid_names = (
        "5.CSV",
        "5.csv.tmp",
        "5.csv\n",
        ".csv",
        "-5.csv",
        "9" * 19 + ".csv",
        "5xcsv",
        "",
    )
    files += [(name, make_content()) for name in invalid_names]
    invalid_contents = (None, "", BOM, "\n", f"\n{header}\n", header.lower())
    invalid_contents += (f"{header},\n", f"{header} ")
    files += [
        (f"{140 + index}.csv", text) for index, text in enumerate(invalid_contents)
    ]
    return [
        (file_id, name, START + timedelta(days=rng.randint(0, 2)), text)
        for file_id, (name, text) in zip(rng.sample(range(1000), len(files)), files)
    ]


def _make_label_lines(rng):
    labels = ("1", "-1", "-1", "")
    lines = [
        f"{record_id},{rng.choice(labels)},{rng.choice(labels)}"
        + rng.choice(("", "\r"))
        for record_id in rng.choices(range(125, 195), k=110)
    ]
    header = "RecordID,In-hospital_death,30-day_mortality"
    lines += [
        None,
        "",
        header,
        "7,1",
        "7,1,1,1",
        "7,0,1",
        "7,1.0,1",
        " 7,1,1",
        "7,1,1\r\r",
    ]
    lines += [
        "x,1,1",
        "007,1,-1",
        "7,-1,1",
        "9" * 19 + ",1,1",
        "8,1,1\n",
        f"{BOM}9,1,1",
    ]
    rng.shuffle(lines)
    return [(3 * index, line) for index, line in enumerate([header, *lines])]


def _make_external_scores(rng, risk_by_id):
    scorers = {
        "smooth": lambda risk: risk + rng.gauss(0, 1),
        "Smooth": lambda risk: float(round(risk)),
        "flat": lambda risk: rng.choice((0.0, -0.0)),
        'long, "tail"/é%2F*': lambda risk: math.exp(40 * (risk + rng.gauss(0, 1))),
        "": lambda risk: -risk * 1e-300,
    }
    rows = [("lonely", 20, START, 1, 0.5), ("silent", 20, START, 1, None)]
    for scorer, score_fn in scorers.items():
        for record_id in rng.sample(list(risk_by_id), 130):
            for day in rng.sample(range(40), rng.choice((1, 1, 2, 3))):
                score = score_fn(risk_by_id[record_id])
                label = _maybe_edge_case(rng, 0.1, (None, 0, 7), 1 if score > 0 else -1)
                score = _maybe_edge_case(rng, 0.08, (None, math.nan, math.inf), score)
                row = (scorer, record_id, START + timedelta(days=day), label, score)
                rows += [row] * rng.choice((1, 1, 1, 2))
    rng.shuffle(rows)
    return rows


def _make_submission_lines(rng):
    def make_data_lines(count=N_HOLDOUT_RECORDS):
        return [f"{rng.choice((1, -1, 0))},{rng.gauss(0, 1):.2f}" for _ in range(count)]

    header = "label,risk_score"
    shared_lines = make_data_lines()
    parsable_lines = [
        '"1","2e-1"',
        " +1 , .5 ",
        "-0,5.",
        "001,-1E+2,more",
        "-01,3\r",
        "1,1e999",
        "1,NaN",
    ]
    parsable_lines += ["1,0x1p3", "1,2d", "1", "0" * 40 + "1,4"]
    bad_label_lines = [
        "1.0,1",
        "2,1",
        ",1",
        "",
        None,
        "1\t,1",
        "--1,1",
        f"{ARABIC_ONE},1",
        '"1,1',
    ]
    files = {
        "twin_a.csv": [header, *shared_lines],
        "twin_b.csv": ['"label","risk_score"\r', *shared_lines],
        "other.csv": ["label", *make_data_lines()],
        "readable.csv": [
            header,
            *parsable_lines,
            *make_data_lines(N_HOLDOUT_RECORDS - len(parsable_lines)),
        ],
        "no_scores.csv": [header, *["1,"] * N_HOLDOUT_RECORDS],
        "bad_labels.csv": [
            header,
            *bad_label_lines,
            *make_data_lines(N_HOLDOUT_RECORDS - len(bad_label_lines)),
        ],
        "marked.csv": [BOM + header, *make_data_lines()],
        "padded.csv": [" label,risk_score", *make_data_lines()],
        "short.CSV": [header, *make_data_lines(N_HOLDOUT_RECORDS - 2)],
        "long.txt": [None, *make_data_lines(N_HOLDOUT_RECORDS + 1)],
        "only_header.csv": [header],
    }
    rows = [
        (name, 5 * index - 7, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _make_saved_models(rng):
    features = max_feature_names()
    models = [
        ("full", "logistic", None),
        ("falls", "logistic", None),
        ("zeros", "logistic", None),
        ("termless", "ridge", None),
        ("tied", "ridge", 3.0),
        ("unknown", "forest", 1.0),
        ("wide", "rbf", 0.1),
        ("level", "rbf", 0.0),
        ("pointless", "rbf", 1.0),
        *(
            (f"gamma {gamma}", "rbf", gamma)
            for gamma in (None, math.nan, math.inf, -1.0)
        ),
    ]
    terms = [("full", name, 50.0, 45.0, 90.0, rng.gauss(0, 1)) for name in features]
    terms += [
        ("falls", "max_HR", 20.0, 50.0, 80.0, 1.0),
        ("falls", "max_Temp", 0.0, 7.0, 7.0, -0.004),
        ("falls", "Age", 60.0, 60.0, 20.0, 0.37),
        ("falls", "max_hr", 3.0, 0.0, 10.0, 0.123),
        ("zeros", "Age", 60.0, 0.0, 100.0, 0.0),
        ("tied", "Gender", 0.0, 0.0, 1.0, 0.5),
        ("tied", "ICUType", 0.0, 2.0, 4.0, 0.5),
        ("unknown", "Age", 60.0, 0.0, 100.0, 1.0),
        ("unsaved", "Age", 60.0, 0.0, 100.0, 1.0),
    ]
    vectors = [[rng.random() for _ in features] for _ in range(12)]
    vectors += [
        vectors[0],
        [],
        vectors[1][:-1],
        [*vectors[2], 0.5],
        [None, *vectors[3][1:]],
    ]
    model_names = ("wide", "level", "gamma nan", "unknown", "unsaved")
    support_rows = [
        (name, rng.gauss(0, 1), vector) for name in model_names for vector in vectors
    ]
    return {
        "risk_models": models,
        "model_terms": terms,
        "model_support": [(index, *row) for index, row in enumerate(support_rows)],
    }
