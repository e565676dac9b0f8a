"""Test data for a small plant. All rows are synthetic; malformed lines and requests are intentional."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from millwatch.columns import (
    AMINA_COL,
    CSV_HEADER_TO_COLUMN,
    DENSITY_COL,
    INPUTS,
    IRON_COL,
    KEY_SENSORS,
    MEASURES,
    PH_COL,
    PREDICTED_COLUMNS,
    SILICA_COL,
    TARGETS,
)

# Central European daylight saving time starts on the last day of this month (02:00 jumps to 03:00).
START = datetime(2024, 3, 18)
HOT_CIRCUIT_ID = 1

_TIMESTAMP_TYPE = pa.timestamp("us")
_ID_TYPE = pa.int64()
_STRING_TYPE = pa.string()
_DOUBLE_TYPE = pa.float64()
_NODE_FIELDS = {
    "feature": _STRING_TYPE,
    "threshold": _DOUBLE_TYPE,
    "missing_left": pa.bool_(),
}
_NODE_FIELDS |= {
    "left_node": pa.int32(),
    "right_node": pa.int32(),
    "leaf_value": _DOUBLE_TYPE,
}


def _double_fields(*names: str) -> dict:
    return dict.fromkeys(names, _DOUBLE_TYPE)


SCHEMAS = {
    "sensor_readings": {
        "reading_id": _ID_TYPE,
        "circuit_id": _ID_TYPE,
        "ts": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        **_double_fields(*MEASURES),
    },
    "export_lines": {
        **dict.fromkeys(("file_id", "line_no", "circuit_id"), _ID_TYPE),
        **{
            "file_name": _STRING_TYPE,
            "delivered_at": _TIMESTAMP_TYPE,
            "raw_text": _STRING_TYPE,
        },
    },
    "lab_assays": {
        "assay_id": _ID_TYPE,
        "circuit_id": _ID_TYPE,
        "sampled_at": _TIMESTAMP_TYPE,
        "reported_at": _TIMESTAMP_TYPE,
        **_double_fields(*TARGETS),
    },
    "prediction_log": {
        **{
            "prediction_id": _ID_TYPE,
            "circuit_id": _ID_TYPE,
            "prediction_time": _TIMESTAMP_TYPE,
            "logged_at": _TIMESTAMP_TYPE,
        },
        **{
            "model_version": _STRING_TYPE,
            **_double_fields(*PREDICTED_COLUMNS.values(), "latency_ms", *KEY_SENSORS),
        },
    },
    "api_requests": {
        "request_id": _ID_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        "endpoint": _STRING_TYPE,
        "body": _STRING_TYPE,
    },
    "scenarios": {
        **{
            "scenario_id": _ID_TYPE,
            "circuit_id": _ID_TYPE,
            "as_of": _TIMESTAMP_TYPE,
            "target_name": _STRING_TYPE,
            "hold_rows": pa.int32(),
        },
        "overrides": pa.list_(
            pa.struct({"sensor": _STRING_TYPE, "new_value": _DOUBLE_TYPE})
        ),
    },
    "chart_requests": {
        **{
            "chart_id": _ID_TYPE,
            "circuit_id": _ID_TYPE,
            "measure_name": _STRING_TYPE,
            "chart_type": _STRING_TYPE,
            "baseline_pct": pa.int32(),
        },
        **_double_fields("delta_sigma", "h_sigma", "ewma_lambda", "limit_width"),
    },
    "model_runs": {
        **{
            "run_id": _ID_TYPE,
            "experiment": _STRING_TYPE,
            "target_name": _STRING_TYPE,
            "started_at": _TIMESTAMP_TYPE,
        },
        **{
            "features": pa.list_(_STRING_TYPE),
            **_double_fields("val_rmse", "test_rmse"),
        },
    },
    "model_trees": {
        "tree_id": _ID_TYPE,
        "run_id": _ID_TYPE,
        "tree_no": pa.int32(),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
    },
    "model_aliases": {
        "change_id": _ID_TYPE,
        "target_name": _STRING_TYPE,
        "alias_name": _STRING_TYPE,
        "run_id": _ID_TYPE,
        "set_at": _TIMESTAMP_TYPE,
    },
    "events": {"event_id": _ID_TYPE, "ts": _TIMESTAMP_TYPE, "value": _DOUBLE_TYPE},
}


def write(data_dir: Path, **tables: list[dict | tuple]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        rows = [
            row if isinstance(row, dict) else dict(zip(fields, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after START."""
    return START + timedelta(hours=float(hours))


def _shuffle_with_duplicates(rows: list, rng: np.random.Generator) -> list:
    rows = rows + [
        rows[index] for index in rng.integers(len(rows), size=len(rows) // 20 + 1)
    ]
    return [rows[index] for index in rng.permutation(len(rows))]


def _inject_missing_values(
    row: dict, columns: tuple[str, ...], probability: float, rng: np.random.Generator
) -> dict:
    missing_values = (None, np.nan, np.inf, -np.inf)
    return row | {
        name: missing_values[rng.integers(4)]
        for name in columns
        if rng.random() < probability
    }


def readings(rng: np.random.Generator) -> list[dict]:
    """Generate three weeks of readings with a late density shift and data quality issues. Targets depend on pH and amine."""
    rows = []
    for circuit_id, n_rows in {
        HOT_CIRCUIT_ID: 2700,
        2: 900,
        3: 150,
        4: 9,
        5: 2,
        6: 1,
    }.items():
        hours = np.sort(rng.uniform(0, 504, n_rows))
        hours = np.floor(hours / 6) * 6 if circuit_id == 2 else hours
        values = {name: (50 + rng.normal(0, 1, n_rows)).round(3) for name in INPUTS}
        values[PH_COL] = (
            9.5 + 0.3 * np.sin(np.arange(n_rows) / 40) + rng.normal(0, 0.05, n_rows)
        ).round(3)
        values[DENSITY_COL] = (
            1.7 + 0.1 * (hours > 400) + rng.normal(0, 0.03, n_rows)
        ).round(3)
        values["starch_flow"][::97] = 500.0
        values["flot_col_01_level"][:] = 450.1
        for index, hour in enumerate(hours):
            row = {name: float(column[index]) for name, column in values.items()}
            if index % 3 == 0:
                quality = (
                    3 * (row[PH_COL] - 9.5)
                    + 0.2 * (row[AMINA_COL] - 50)
                    + rng.normal(0, 0.05)
                )
            row |= {
                IRON_COL: round(64 + quality, 3),
                SILICA_COL: round(3 - quality / 2, 3),
            }
            if circuit_id == 3 or (circuit_id == HOT_CIRCUIT_ID and 100 <= index < 400):
                row["starch_flow"] = None
            delay_hours = (
                30.0
                if rng.random() < 0.03
                else rng.choice([0.001, 0.5, 2.0, -0.01], p=[0.9, 0.05, 0.03, 0.02])
            )
            timestamps = {
                "ts": None if rng.random() < 0.01 else at(hour),
                "received_at": at(hour + delay_hours),
            }
            rows.append(
                _inject_missing_values(row, MEASURES, 0.001, rng)
                | timestamps
                | {"circuit_id": circuit_id}
            )
    rows.append({"circuit_id": 7, "ts": None, "received_at": at(1)})
    ids = rng.permutation(len(rows)) - 50
    return _shuffle_with_duplicates(
        [row | {"reading_id": int(reading_id)} for row, reading_id in zip(rows, ids)],
        rng,
    )


def _generate_assays_and_predictions(
    rng: np.random.Generator,
) -> tuple[list[dict], list[dict]]:
    assays, predictions = [], []
    for index in range(900):
        hour = rng.integers(0, 288) / 4 + 300 if index % 2 else rng.integers(0, 504)
        row = {
            IRON_COL: round(64 + 3 * (hour > 340) + rng.normal(0, 0.3), 2),
            SILICA_COL: round(rng.normal(3, 0.3), 2),
        }
        timestamps = {
            "sampled_at": None if index % 97 == 0 else at(hour),
            "reported_at": at(int(hour) + rng.choice([1, 2, 7, 40])),
        }
        assays.append(
            _inject_missing_values(row, TARGETS, 0.05, rng)
            | timestamps
            | {"assay_id": index, "circuit_id": 1 + (index % 7 == 0)}
        )
    for index in range(1500):
        hour = rng.integers(0, 864) / 12 + 300
        numeric_columns = (*PREDICTED_COLUMNS.values(), "latency_ms", *KEY_SENSORS)
        row = dict(
            zip(
                numeric_columns,
                rng.normal(
                    [64, 3, 70, 50, 51, 9.5, 1.7], [0.3, 0.3, 20, 1, 1, 0.3, 0.03]
                ).round(3),
            )
        )
        timestamps = {
            "prediction_time": at(hour),
            "logged_at": at(hour + rng.choice([0, 0, 0, 3, 6, 30])),
        }
        identifiers = {
            "prediction_id": index,
            "circuit_id": (1, 1, 1, 2, 9)[index % 5],
            "model_version": ("v1", "V1", None)[index % 3],
        }
        predictions.append(
            _inject_missing_values(row, numeric_columns, 0.03, rng)
            | timestamps
            | identifiers
        )
    return _shuffle_with_duplicates(assays, rng), _shuffle_with_duplicates(
        predictions, rng
    )


def export_lines(rng: np.random.Generator) -> list[tuple]:
    """Generate CSV export lines covering header variants, missing or extra fields, and blank or malformed lines."""
    valid_lines = [",".join(CSV_HEADER_TO_COLUMN)] + [
        ",".join(
            [
                f"{at(310 + index / 7):%Y-%m-%d %H:%M:%S}",
                *(f'"{x:.2f}"'.replace(".", ",") for x in rng.normal(50, 5, 23)),
            ]
        )
        for index in range(60)
    ]
    edge_case_lines = [
        '\ufeff"date",Ore Pulp pH,Note,Ore Pulp pH,ore pulp density, Amina Flow,Starch Flow,Note',
        '2024-03-30 22:00:00," 9,5 ","pump ""A"", stopped",1,2,3,-1.5e+3,second',
        "2024-03-30 22:00:00,+9.75,ação,1,2,3,1E999",
        '2024-03-31 02:30:00,"1.234,5",,,,,NaN,x,surplus,fields',
        "2024-02-30 00:00:00,9.,a,1,2,3,.5",
        "2024-3-1 00:00:00,0x10",
        " 2024-03-19 23:59:59 ,7d,,,,,Infinity",
        "2024-03-19T10:00:00,\t9",
        '2024-03-20 24:00:00,"9,1',
        '2024-03-21 00:00:00,"9,1',
        *("", None, " ", ",,,"),
    ]
    files = {
        1: valid_lines,
        2: edge_case_lines + [edge_case_lines[0]],
        3: [None, valid_lines[1]],
        4: [valid_lines[0]],
        5: valid_lines[:3],
        6: ["a,b", "1,", "2.5"],
    }
    delivery_hours = {1: 330, 2: 400, 3: 331, 4: 331, 5: 320, 6: 500}
    rows = [
        (file_id, line_no, 1, "export.csv", at(delivery_hours[file_id]), line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines)
    ]
    rows.append((7, 4, 2, "headless.csv", at(340), valid_lines[2]))
    rows += [
        (8, line_no, 3, "header_came_last.csv", at(490 - 80 * line_no), line)
        for line_no, line in enumerate(valid_lines[:3])
    ]
    return _shuffle_with_duplicates(rows, rng)


def make_stump(
    feature: str,
    threshold: float,
    left_value: float,
    right_value: float,
    missing_left: bool = True,
) -> list[dict]:
    """Return the nodes of a decision tree with a single split."""
    split_node = {
        "feature": feature,
        "threshold": threshold,
        "missing_left": missing_left,
        "left_node": 2,
        "right_node": 1,
    }
    return [split_node, {"leaf_value": right_value}, {"leaf_value": left_value}]


def _build_model_registry() -> dict[str, list]:
    signature = [PH_COL, f"{PH_COL}_mean_30", f"{PH_COL}_max_180"]
    two_level_tree = make_stump(PH_COL, 9.4005, 63.2, 0)
    two_level_tree[1] = make_stump(f"{PH_COL}_mean_30", 9.60001, 0, 0, False)[0] | {
        "left_node": 3,
        "right_node": 4,
    }
    trees_by_run = {
        1: [
            two_level_tree + [{"leaf_value": 64.0}, {"leaf_value": 64.7}],
            make_stump(f"{PH_COL}_max_180", 9.9505, 0.0, 0.11),
            make_stump(f"{PH_COL}_std_30", 0.07001, 0.013, -0.02),
            make_stump(f"{AMINA_COL}_mean_30", 50.10001, -0.031, 0.05),
            make_stump(f"{AMINA_COL}_lag_30", 50.5005, 0.007, -0.07, False),
            make_stump(f"{DENSITY_COL}_min_540", 1.5805, 0.19, 0.0),
            make_stump("starch_flow_mean_30", 60.0001, 0.003, 0.0, False),
            make_stump("Ore_Pulp_PH", 0.0, 0.001, 100.0),
            make_stump(f"{PH_COL}_mean_7", 9.5, 100.0, 0.0, False),
            make_stump("hour_of_day", 2.0, 0.017, 0.0),
        ],
        2: [[{"leaf_value": 64.25}]],
        3: [
            make_stump(AMINA_COL, 50.0005, 3.1, 2.9),
            make_stump(f"{DENSITY_COL}_lag_540", 1.7005, 0.0, 0.01),
        ],
    }
    return {
        "model_trees": [
            (run_id * 100 - tree_no, run_id, tree_no, nodes)
            for run_id, trees in trees_by_run.items()
            for tree_no, nodes in enumerate(trees)
        ],
        "model_runs": [
            (1, "baseline_fresh", IRON_COL, at(5), signature, 0.4, 0.5),
            (2, "baseline", IRON_COL, at(5), None, None, 0.0),
            (3, "baseline", SILICA_COL, at(2), [AMINA_COL], 0.5, np.nan),
            (4, "baseline_fresh", SILICA_COL, at(9), [], 0.3, 0.3),
            (5, "baseline_fresh", None, at(9), None, 0.3, np.inf),
            (6, "baseline", None, at(1), None, 0.3, 0.3),
        ],
        "model_aliases": [
            (1, IRON_COL, "production", 2, at(6)),
            (2, IRON_COL, "production", 1, at(6)),
            (3, IRON_COL, "fallback", 2, at(7)),
            (4, SILICA_COL, "production", 3, at(8)),
            (5, SILICA_COL, "staging", 4, at(9)),
            (6, SILICA_COL, "fallback", None, at(9)),
            (7, "recovery's", "production", 2, at(9)),
        ],
    }


def _requests() -> list[tuple]:
    features = {
        PH_COL: 9.5,
        f"{PH_COL}_mean_30": 9.59,
        f"{PH_COL}_max_180": 9.9,
        AMINA_COL: 51,
    }
    row = {"features": features}
    base_whatif = {
        "current_features": features,
        "overrides": {PH_COL: 10.5},
        "target": IRON_COL,
    }
    predict_payloads = [
        {"rows": [row]},
        *(
            {"rows": [row, {"features": {"ação": 1e-3}, "other": 1}], "target": target}
            for target in (IRON_COL, "", None, "recovery's", " x", 5)
        ),
        *(
            {"rows": rows}
            for rows in (
                [],
                None,
                {},
                [1],
                [{}],
                [None],
                [{"features": []}],
                [{"features": {}}],
            )
        ),
        *(
            {"rows": [row, {"features": {PH_COL: value}}]}
            for value in (None, "9.5", True, [1], 10**20)
        ),
        [{"rows": [row]}],
        "rows",
    ]
    whatif_payloads = [
        base_whatif,
        *(
            base_whatif | {"overrides": overrides}
            for overrides in (
                {},
                {DENSITY_COL: 1},
                {PH_COL: 11, f"{PH_COL}_mean_30": 1},
                {PH_COL: "1"},
                None,
            )
        ),
        *(
            base_whatif | {"target": target}
            for target in (SILICA_COL, "", None, IRON_COL.upper(), 1)
        ),
        base_whatif | {"current_features": {PH_COL: 9.5}},
    ]
    requests = [("predict", json.dumps(body)) for body in predict_payloads] + [
        ("whatif", json.dumps(body)) for body in whatif_payloads
    ]
    for endpoint, body in (requests[0], requests[len(predict_payloads)]):
        requests += [
            (endpoint, variant)
            for variant in (
                None,
                "",
                body[:-9],
                body + " x",
                f"{body}, {body}",
                f" {body}\n",
            )
        ]
        requests += [(endpoint, body + suffix) for suffix in ("]", "] junk", "],[{}")]
    return [
        (request_id, at(request_id), *request)
        for request_id, request in enumerate(requests)
    ] * 2


def build_edge_case_tables() -> dict[str, list]:
    """Return the rows of every input table in the edge case dataset, keyed by table name."""
    rng = np.random.default_rng(7)
    assays, predictions = _generate_assays_and_predictions(rng)
    overrides = (
        [],
        [(PH_COL, 10.4)],
        [(AMINA_COL, 58.0), (DENSITY_COL, 1.5), ("starch_flow", 70.0)],
        [("Ore_Pulp_PH", 1.0), (IRON_COL, 1.0)],
    )
    targets = (IRON_COL, IRON_COL, SILICA_COL, "recovery's", "unknown")
    hold_rows = (None, 1, 31, 0, 700, -4, 540)
    chart_types = ("shewhart", "cusum", "ewma", "xbar")
    measures = (PH_COL, "starch_flow", IRON_COL, "flot_col_01_level", "ts")
    events = [
        (
            int(n // 2),
            None if n % 50 == 0 else at(n // 5),
            (n % 17 / 4, None, np.nan)[n % 23 // 21 * (n % 2 + 1)],
        )
        for n in range(2500)
    ]
    return {
        "sensor_readings": readings(rng),
        "export_lines": export_lines(rng),
        "lab_assays": assays,
        "prediction_log": predictions,
        "api_requests": _requests(),
        "scenarios": [
            (
                n,
                (1, 1, 1, 2, 3, 6, 8, 1, 2)[n % 9],
                at(n * 6 - 12),
                targets[n % 5],
                hold_rows[n % 7],
                overrides[n % 4],
            )
            for n in range(90)
        ],
        "chart_requests": [
            (
                n,
                (1, 2, 3, 4, 8, 1, 1)[n % 7],
                measures[n % 5],
                chart_types[n % 4],
                *((5, 2.0, 3.0, 0.05, 2.0) if n % 3 else ()),
            )
            for n in range(60)
        ],
        "events": _shuffle_with_duplicates(events, rng),
        **_build_model_registry(),
    }
