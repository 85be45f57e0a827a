"""Helpers for building test tables. All data is synthetic, including names and malformed text."""

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_DOUBLES = pa.list_(pa.float64())
_TIME = pa.timestamp("us")
_SPARSE = pa.struct(
    {"size": pa.int32(), "indices": pa.list_(pa.int32()), "vals": _DOUBLES}
)
_ADDRESS = pa.struct({"city": pa.string(), "country": pa.string()})

TABLE_SCHEMAS = {
    "articles": {
        "article_id": pa.int64(),
        "title": pa.string(),
        "redirect_title": pa.string(),
        "revised_at": _TIME,
        "text": pa.string(),
    },
    "stop_words": {"word": pa.string()},
    "page_edits": {
        "title": pa.string(),
        "number_of_edits": pa.int64(),
        "redacted": pa.bool_(),
    },
    "people": {
        "person_id": pa.int64(),
        "name": pa.string(),
        "age": pa.int64(),
        "address": _ADDRESS,
    },
    "flowers": {"flower_id": pa.int64(), "label": pa.float64(), "features": _SPARSE},
    "specimens": {
        "specimen_id": pa.int64(),
        "target": pa.int32(),
        "measures": _DOUBLES,
    },
    "vector_entries": {"vector_id": pa.int64(), "idx": pa.int32(), "val": pa.float64()},
    "model_scores": {
        "flower_id": pa.int64(),
        "model_name": pa.string(),
        "scored_at": _TIME,
        "raw_scores": _DOUBLES,
        "prediction": pa.float64(),
    },
}


def write_table(data_dir, name: str, rows, partition: str = "") -> None:
    """Append rows to a table as a new Parquet file, optionally in a partition subdirectory."""
    table_dir = Path(data_dir) / f"{name}.parquet" / partition
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name])), file_path
    )


def read_rows(data_dir, name: str) -> list[tuple]:
    records = pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
    return [tuple(record.values()) for record in records]


def make_sparse_vector(*values: float) -> tuple:
    """Return a sparse vector that explicitly stores every given value."""
    return len(values), list(range(len(values))), list(values)


_MARCH = datetime(2024, 3, 7, 23, 59, 59)
_APRIL = datetime(2024, 4, 1)
_SKIPPED_DAY = datetime(2011, 12, 30, 12)
_UNUSUAL_CHARACTERS = "\N{KELVIN SIGN}elvin\N{ZERO WIDTH SPACE}scale Цветок \N{BLOSSOM}"

EDGE_CASE_ROWS = {
    "articles": [
        (
            9,
            "Lake",
            None,
            _MARCH,
            "The lake, the LAKE and [[the|shore]]: Über café_2 ab abc x1y",
        ),
        (
            9,
            "Lake",
            None,
            _MARCH,
            "The lake, the LAKE and [[the|shore]]: Über café_2 ab abc x1y",
        ),
        (
            -4,
            "Lake",
            None,
            _SKIPPED_DAY,
            "reed fern moss pine alder birch\nreed\tfern it's",
        ),
        (
            11,
            "lake ",
            None,
            None,
            f"{_UNUSUAL_CHARACTERS} shore padded Upper " + "z" * 3000,
        ),
        (12, "", None, _APRIL, ""),
        (13, "Marks", None, _APRIL, "?! -- ..."),
        (14, "Stops", None, _APRIL, "the and THE"),
        (15, "<PARSE ERROR>", None, _MARCH, "<page><tit"),
        (15, "<PARSE ERROR>", None, _MARCH, "<page><tit"),
        (16, "<PARSE ERROR>", "Lake", None, None),
        (17, "<parse error>", None, _MARCH, "near miss"),
        (18, None, None, _MARCH, "untitled words"),
        (19, "Pond", "", _APRIL, "empty redirect"),
        (20, "Tarn", None, _APRIL, None),
    ],
    "stop_words": [
        ("the",),
        ("and",),
        ("the",),
        ("",),
        ("ab",),
        (" padded",),
        ("Upper",),
        ("it's",),
        ("x1y",),
        ("back\\",),
        ("${env:HOME}",),
        ("café",),
    ],
    "page_edits": [
        ("Lake", 3, False),
        ("Lake", 3, False),
        ("Lake", 2**40, None),
        ("Lake", None, True),
        ("", -1, True),
        ("Marks", None, None),
        (None, 7, False),
        (None, None, None),
    ],
    "people": [
        (1, "Ana Vell", 31, ("Orme", "USA")),
        (1, "Ana Vell", 31, ("Orme", "USA")),
        (1, None, 999, (None, "USA")),
        (2, "Bo Tarn", 30, ("Orme", "usa")),
        (3, "Cy Holt", None, ("Orme", "USA ")),
        (4, "Di Marsh", 45, None),
        (5, "Ed Fenn", 50, (None, None)),
        (6, "Fay Roe", -1, ("Lund", "XAD")),
    ],
    "flowers": [
        (-(2**63), 1.0, make_sparse_vector(-0.5, 0.5, -0.6, -0.4)),
        (2, 1.0, make_sparse_vector(-0.75, 0.25, -0.5, -0.5)),
        (3, 1.0, make_sparse_vector(-0.0, 0.0, -0.7, -0.2)),
        (5, 2.0, (4, [], [])),
        (7, 2.0, (4, [1, 3], [-0.25, 0.3])),
        (8, 2.0, make_sparse_vector(-0.25, 0.125, 0.1, 0.2)),
        (9, 3.0, make_sparse_vector(-0.25, 0.125, 0.1, 0.2)),
        (10, 3.0, make_sparse_vector(0.5, 0.75, 0.6, 0.1)),
        (11, 3.0, make_sparse_vector(40.0, -3.0, 0.6, 0.1)),
        (12, 10.0, make_sparse_vector(nan, 0.1, 0.2, 0.3)),
        (13, 10.0, make_sparse_vector(inf, -inf, 0.2, 0.3)),
        (14, 10.0, make_sparse_vector(0.1, 0.2, nan, 0.3)),
        (15, 0.0, None),
        (16, nan, make_sparse_vector(0.3, -0.6)),
        (17, inf, make_sparse_vector(0.3)),
        (18, 4.0, (0, [], [])),
        (19, None, make_sparse_vector(0.1, 0.2, 0.3, 0.4, 0.5)),
        (20, None, make_sparse_vector(-0.25, 0.125, 0.1, 0.2)),
        (2**63 - 1, None, (4, [0], [0.9])),
    ],
    "specimens": [
        *[
            (specimen_id, specimen_id % 3, [4.0, 2.0, 5.5, 1.5])
            for specimen_id in range(20, 33)
        ],
        (-7, 0, [3.0, 2.0, 5.5, 1.5]),
        (1, 1, [5.0, 2.0, 5.5, 1.5]),
        (2, 2, [40.0, 20.0, 55.0, 15.0]),
        (3, 2, [-0.0, 0.0, 0.0, 0.0]),
        (4, None, [4.0, 2.0, 5.5, 1.5]),
        (5, None, [400.0, 0.0, 0.0, 0.0]),
        (6, 0, None),
        (7, 1, []),
        (8, 2, [1.0]),
        (9, None, [1.0, 2.0]),
        (10, 0, [1.0, None, 3.0, 4.0]),
        (11, 1, [nan, 2.0, -inf, 4.0]),
        (2**62, 1, [1.0, 2.0, 3.0, 4.0, 5.0, nan]),
    ],
    "vector_entries": [
        (1, 4999, 2.5),
        (1, 0, -1.0),
        (1, 0, -1.0),
        (1, 7, 3.0),
        (1, 7, -3.0),
        (1, 0, nan),
        (2, 0, -4.0),
        (2, 12, 0.0),
        (2, 5000, 1.0),
        (3, -1, 1.0),
        (3, None, 1.0),
        (3, 3, None),
        (3, 3, inf),
    ],
    "model_scores": [
        (2, "tied", _MARCH, [0.0, -0.0], 0.0),
        (2, "tied", _MARCH, [0.0, -0.0], 0.0),
        (5, "tied", _APRIL, [-0.0, 0.0], -0.0),
        (7, "tied", _SKIPPED_DAY, [-inf, inf], 1.0),
        (3, "tied", None, [inf, -inf], 1.0),
        (8, "tied", _APRIL, [0.5, nan], nan),
        (8, "tied", _APRIL, [0.5, None], None),
        (8, "tied", _APRIL, [0.5], 2.0),
        (9, "tied", _APRIL, [0.1, 0.2, 0.7], 2.0),
        (12, "tied", _APRIL, None, 5.0),
        (7, "Tied", _MARCH, [0.0, 1.0], 1.0),
        (16, "no truth", _MARCH, [0.0, 1.0], nan),
        (19, "no truth", _MARCH, [0.0, 1.0], 1.0),
        (999, "no flower", _MARCH, [0.0, 1.0], 1.0),
    ],
}
