"""Build a small dataset covering the edge cases that the tables may contain and that could break a job.

All values added here are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES
from uptake.sources.schemas import MODEL_COLUMNS

NAN = float("nan")

# The last two sort one way by code point and the other way in UTF-16.
_EDGE_CASE_BRANDS = [
    None,
    "",
    " ",
    "NULL",
    " QUVEX ",
    "quvex",
    "\tQUVEX",
    "ZÉPHLIX",
    "小品牌",
    "a'b\"c\\",
    "Ａ",
    "\U0001f4f1",
]
_EDGE_CASE_LABELS = [
    "1.0",
    "1e0",
    "\t1",
    "1\n",
    " +1 ",
    "-0",
    "2147483648",
    "-2147483648",
    "0000000000001",
    "+",
    "1 1",
    None,
]
_EDGE_CASE_AMOUNTS = [NAN, -0.0, 0.0, None, -1e-300, 9999999.0, 49.0]
_EDGE_CASE_PROBABILITIES = [
    0.0,
    -0.0,
    1.0,
    0.5,
    0.5000000000000001,
    1.0000000000000002,
    NAN,
    None,
    -1.0,
    55.0,
    0.1,
    0.7,
]


def _add_subscriber_edge_cases(rows: list[dict], draw: random.Random) -> None:
    for row in rows[: len(rows) // 3]:
        row.update(dict.fromkeys(MODEL_COLUMNS), term_brand="QUVEX", city_cd=1)
    for row in draw.sample(rows, 80):
        row.update(
            term_brand=draw.choice(_EDGE_CASE_BRANDS),
            cm_acct_fee=draw.choice(_EDGE_CASE_AMOUNTS),
            is_owe=draw.choice([-1, 0, 2]),
        )
    for row in rows:
        row.update(cm_waln_flow=0.1, app2=None, data_iral=draw.choice([1, 2, 3]))


def _add_labeled_edge_cases(rows: list[dict], draw: random.Random) -> None:
    _add_subscriber_edge_cases(rows, draw)
    for row, label in zip(
        draw.sample(rows, len(_EDGE_CASE_LABELS)), _EDGE_CASE_LABELS, strict=True
    ):
        row["label"] = label
    rows[0]["mbl_no"] = -5
    rows[1]["mbl_no"] = 2**63 - 1


def _add_flagged_edge_cases(rows: list[dict], draw: random.Random) -> None:
    _add_subscriber_edge_cases(rows, draw)
    rows += [rows[-1]] * 250
    rows += [
        rows[-1] | {"cm_arpu": amount, "flag": flag}
        for amount in (NAN, None, 0.0)
        for flag in (0, 0, 3, None)
    ]


def _add_feed_edge_cases(rows: list[dict], draw: random.Random) -> None:
    rows[:] = {row["feed_id"]: row for row in rows}.values()
    _add_subscriber_edge_cases(rows, draw)
    for row in draw.sample(rows, 60):
        row.update(
            mbl_no=7,
            snapshot_at=datetime(2024, 3, 10, 2, 30),
            data_iral=draw.choice([None, 9]),
        )
    for row in draw.sample(rows, 20):
        row.update(mbl_no=draw.choice([None, row["mbl_no"]]), city_cd=None)
        row["snapshot_at"] = datetime(2024, 1, 1) - timedelta(
            microseconds=draw.choice([0, 1])
        )
    for row in draw.sample(rows, 40):
        row["loaded_at"] = row["snapshot_at"] + timedelta(
            hours=24, microseconds=draw.choice([0, 1])
        )
    rows += [rows[-1]] * 100 + [row for row in rows if row["mbl_no"] is None]


def _add_score_log_edge_cases(rows: list[dict], draw: random.Random) -> None:
    rows[:] = {row["score_id"]: row for row in rows}.values()
    for row in draw.sample(rows, 300):
        row.update(
            probability=draw.choice(_EDGE_CASE_PROBABILITIES),
            mbl_no=draw.choice([7, None]),
            city_cd=None,
        )
    for row in draw.sample(rows, 80):
        offset = timedelta(
            hours=12 * draw.randrange(10), microseconds=draw.choice([0, 1])
        )
        row.update(
            request_id=1,
            logged_at=datetime(2024, 3, 8) + offset,
            scored_at=datetime(2024, 3, 8),
        )
    scores_by_model = {
        "invalid": [(NAN, 1), (2.0, 0)],
        "only_ones": [(0.2, 1), (0.9, 1)],
        "only_zeros": [(0.6, 0)],
        "constant": [(0.3, 0), (0.3, 1), (0.3, 1)],
        "separated": [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)],
        "reversed": [(0.1, 1), (0.2, 1), (0.3, 0), (0.4, 1), (1.0, 0)],
        "Champion": [(0.9, 0)],
    }
    for model, scores in scores_by_model.items():
        for probability, label in scores:
            overrides = {
                "score_id": len(rows),
                "model_name": model,
                "probability": probability,
                "label": label,
            }
            rows.append(rows[0] | overrides)
    rows += [
        rows[1]
        | {"score_id": 0, "model_name": "champion", "probability": 0.3, "label": 1}
    ] * 500


_EDGE_CASE_INJECTORS = {
    "vip_labeled": _add_labeled_edge_cases,
    "vip_flagged": _add_flagged_edge_cases,
    "subscriber_feed": _add_feed_edge_cases,
    "score_log": _add_score_log_edge_cases,
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy a data directory, adding hot keys, duplicates, ties and dirty values. Write each table as three files."""
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name in _EDGE_CASE_INJECTORS:
            _EDGE_CASE_INJECTORS[name](rows, rng)
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"part-{part}.parquet",
            )
