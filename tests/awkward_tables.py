"""Small source tables in which nearly every row is a corner case.

All data, including the malformed text and bytes, is synthetic. Values are sampled from short lists, so key
collisions, ties and duplicates are frequent, and one hub vertex accounts for about a third of the data.
"""

from __future__ import annotations

import random
import struct
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import model
from tests.model import LONG_MAX, LONG_MIN

HUB_VERTEX_ID = -77
IDS = [*model.EXTREME_IDS, 100, 200, 300, 400, *[HUB_VERTEX_ID] * 8]
NAMES = [
    "",
    "a",
    "B",
    "a ",
    "a!",
    'a"',
    "\\",
    "\t",
    "é",
    "e\u0301",
    "ｚ",
    "\U0001f33f",
    "null",
    "x" * 30_000,
]
COUNTS = [0, 1, 2, 10, -1, LONG_MIN, LONG_MAX]
DATES = [
    "2024",
    "20243",
    "202403",
    "20240230",
    "2024031002",
    "20240310023000",
    "20240300",
    "1970",
    "1583",
    "15830000",
]
DATES += ["19691231235959", "99999999999999", "2024030110"]
BAD_DATES = [
    None,
    "",
    "202",
    "1582",
    "2024-03-05",
    " 2024",
    "2024\n",
    "202403051015001",
    "٢٠٢٤",
]
INTEGERS = [
    "",
    "0",
    "-0",
    "+7",
    "007",
    "0" * 50 + "9",
    str(LONG_MIN),
    str(LONG_MAX),
    str(2**63),
    "00" + str(2**64 - 1),
]
BAD_INTEGERS = [
    " 7",
    "7 ",
    "1.0",
    "1e3",
    "-",
    "0x1F",
    str(2**64),
    str(LONG_MIN - 1),
    f"+{2**63}",
    "٧",
    "9" * 60,
]
DOUBLES = [
    "",
    ".5",
    "8.",
    "-0",
    " 2.25\t",
    "4.5d",
    "0.1f",
    "3e7",
    "1e999",
    "1e-999",
    "0x1.8p1",
    "-NaN",
    "+Infinity",
]
BAD_DOUBLES = [" ", ".", "1e", "inf", "nan", "NaNd", "0x10", "1_0", "1,5", "1.5\u00a0"]
VALUES = [
    b"{}",
    b'{"name":"a","cnt":1}',
    b'{"name":"B","cnt":0}',
    b' {"cnt":7, "other":[{}]} ',
    b'{"name":"\\u00e9"}',
]
VALUES += [
    b'{"name":null,"cnt":null}',
    b'{"name":"a,b"}',
    b'{"name":"a\\rb"}',
    b'{"cnt":-9223372036854775808}',
]
BAD_VALUES = [
    b"",
    b"{",
    b"null",
    b"[{}]",
    b"{}x",
    b"{}{}",
    b"{'cnt':1}",
    b'{"name":"\xff"}',
    b'{"name":5}',
]
BAD_VALUES += [
    b'{"cnt":"1"}',
    b'{"cnt":1.0}',
    b'{"cnt":1e2}',
    b'{"cnt":true}',
    b'{"cnt":9223372036854775808}',
]
VERSIONS = [
    0,
    0,
    *map(model.version, [-1, 0, 1688169599, 1688169600, 1688169601, 1709251200]),
]
TAGS = {
    0: ["int"],
    1: ["string", "timestamp", "double"],
    2: [],
    3: ["bool", "string"],
    4: ["float"],
    5: ["INT"],
}
TAGS[2**30 - 1] = ["double"] * 11

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_BYTES = pa.binary()
_TIME = pa.timestamp("us")


def write(output_dir: Path, with_rows: bool = True, seed: int = 5) -> str:
    draw = random.Random(seed)
    builders = [
        edge_lines,
        edge_changes,
        vertex_changes,
        tag_schemas,
        accounts,
        device_logins,
        stored_records,
    ]
    for builder in [
        *builders,
        pending_records,
        vertex_requests,
        customer,
        orders,
        part,
        lineitem,
        id_dictionary,
    ]:
        schema, rows = builder(draw)
        draw.shuffle(rows)
        records = [dict(zip(schema, row)) for row in rows] if with_rows else []
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            output_dir / f"{builder.__name__}.parquet",
        )
    return str(output_dir)


def _biased_choice(draw, common_values, rare_values=(None,), share=0.9):
    return draw.choice(common_values if draw.random() < share else rare_values)


def _random_arrival_time(draw) -> datetime:
    base_time = draw.choice(
        [datetime(2024, 3, 1, 11), datetime(2024, 3, 10), datetime(2024, 3, 10, 2, 30)]
    )
    return base_time + timedelta(
        microseconds=draw.choice([-1, 0, 1, draw.randrange(10**9)])
    )


def edge_lines(draw):
    def make_valid_line() -> str:
        endpoints = [
            draw.choice(["{}", "{}", "{:+}", "{:025}"]).format(draw.choice(IDS))
            for _ in range(2)
        ]
        count = draw.choice(INTEGERS)
        return ",".join([*endpoints, draw.choice(NAMES), count]) + draw.choice(
            ["", ",", ",,x"] if count else [",,x"]
        )

    malformed_lines = [
        "",
        " ",
        ",,,",
        "src,dst,name,cnt",
        "1,2,a",
        "1,2,a,",
        "1,2,a,,,",
        "1, 2,a,3",
        f"{2**64 - 1},2,a,3",
    ]
    malformed_lines += [f"1,2,a,{text}" for text in BAD_INTEGERS]
    path_lines = [
        f"{1000 + i * 7 % 23},{1000 + (i + 1) * 7 % 23},path,1" for i in range(22)
    ]
    lines_by_file = {
        "a.txt": [
            "\ufeff1,2,marked,3",
            *malformed_lines,
            *(make_valid_line() for _ in range(60)),
        ],
        "B.txt": [make_valid_line() for _ in range(200)],
        "é =%.txt": [*path_lines, "555,555,loop,1", "555,555,loop,1"],
        "0.txt": ["\ufeff8,9,marked,3"],
    }
    rows = [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return {"file_name": _TEXT, "line_no": _LONG, "line_text": _TEXT}, rows


def edge_changes(draw):
    def make_change(src, edge_type, rank, dst):
        props = _biased_choice(
            draw,
            [
                {
                    "name": _biased_choice(draw, NAMES),
                    "cnt": _biased_choice(draw, COUNTS),
                }
            ],
        )
        return (
            src,
            edge_type,
            rank,
            dst,
            _biased_choice(draw, DATES, BAD_DATES),
            props,
            _random_arrival_time(draw),
        )

    def random_edge_type():
        return _biased_choice(
            draw, [1, 1, 1, 256, 2**30 - 1], [None, 0, -1, 2**30, -(2**31)]
        )

    ranks = [0, 0, 0, -1, LONG_MAX]
    endpoints = [*IDS, 901, 902]
    changes = [
        make_change(
            _biased_choice(draw, endpoints),
            random_edge_type(),
            _biased_choice(draw, ranks),
            _biased_choice(draw, endpoints),
        )
        for _ in range(500)
    ]
    changes += [
        make_change(HUB_VERTEX_ID, 1, rank, draw.choice(IDS)) for rank in range(-70, 70)
    ]
    rows = [
        (change_id, *fields)
        for change_id, fields in zip([LONG_MIN, LONG_MAX, *range(-300, 1000)], changes)
    ]
    schema = {
        "change_id": _LONG,
        "src": _LONG,
        "edge_type": _INT,
        "edge_rank": _LONG,
        "dst": _LONG,
        "changed_at": _TEXT,
    }
    schema |= {"props": pa.struct({"name": _TEXT, "cnt": _LONG}), "arrived_at": _TIME}
    return schema, rows + draw.choices(rows, k=60)


def vertex_changes(draw):
    values_by_type = {
        "int": (INTEGERS, BAD_INTEGERS),
        "timestamp": (INTEGERS, BAD_INTEGERS),
        "double": (DOUBLES, BAD_DOUBLES),
    }
    values_by_type |= {
        "bool": ([None], ["true", ""]),
        "string": ([*NAMES, "[1]", "]", "a\nb", "\x00"], ["NaN"]),
    }

    def random_raw_value(prop_type):
        common_values, rare_values = values_by_type.get(prop_type, (["1"], ["1"]))
        return _biased_choice(draw, [*common_values, None], rare_values, share=0.95)

    rows = []
    for change_id in range(400):
        tag_id = _biased_choice(draw, list(TAGS), [None, -1, 9, 2**30, 2**32 + 1])
        values = _biased_choice(
            draw,
            [[random_raw_value(prop_type) for prop_type in TAGS.get(tag_id, [])]],
            [None, [], ["1"] * 4],
        )
        rows.append(
            (
                change_id,
                _biased_choice(draw, IDS),
                tag_id,
                _biased_choice(draw, DATES, BAD_DATES),
                values,
                _random_arrival_time(draw),
            )
        )
    schema = {
        "change_id": _LONG,
        "vid": _LONG,
        "tag_id": _LONG,
        "changed_at": _TEXT,
        "prop_values": pa.list_(_TEXT),
    }
    return schema | {"arrived_at": _TIME}, rows + draw.choices(rows, k=30)


def tag_schemas(draw):
    prop_types_by_tag = {**TAGS, -1: [], 2**30: []}
    schema = {"tag_name": _TEXT, "tag_id": _LONG, "prop_types": pa.list_(_TEXT)}
    return schema, [
        (f"tag{tag_id}", tag_id, prop_types)
        for tag_id, prop_types in prop_types_by_tag.items()
    ]


def accounts(draw):
    floats = [
        0.0,
        -0.0,
        0.1,
        0.001,
        0.00025,
        9999999.0,
        1e7,
        2e23,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    columns = {
        "handle": (_TEXT, NAMES),
        "verified": (pa.bool_(), [True, False]),
        "tier": (pa.int8(), [0, 1, -128, 127]),
        "area_code": (pa.int16(), [0, 256, -32768]),
        "login_days": (_INT, [0, 65536, -(2**31)]),
        "points": (_LONG, [*COUNTS, 2**32, 2**53 + 1]),
        "trust": (pa.float32(), [*floats, 3.4028234e38, 1e-45]),
        "balance": (
            pa.float64(),
            [*floats, 1.7976931348623157e308, 1e-300, 5e-324, 12345678.9],
        ),
        "bio": (_TEXT, NAMES),
        "legacy_code": (
            _BYTES,
            [
                b"",
                b"12",
                b"-0",
                b"1.5",
                b" 7",
                b"\xff",
                b"\xc3(",
                b"a\x00b",
                b"\xfe" * 200,
            ],
        ),
        "quota_text": (_TEXT, INTEGERS * 3 + BAD_INTEGERS),
        "rate_text": (_TEXT, DOUBLES * 3 + BAD_DOUBLES),
        "joined_at": (_TEXT, DATES * 3 + BAD_DATES),
        "updated_at": (_TIME, [datetime(2024, 3, 1)]),
    }
    account_numbers = {*IDS, *range(0, 30_000, 100)}
    rows = [
        (
            account_no,
            *(
                _biased_choice(draw, values, share=0.95)
                for _, values in columns.values()
            ),
        )
        for account_no in account_numbers
    ]
    return {"account_no": _LONG} | {
        name: data_type for name, (data_type, _) in columns.items()
    }, rows


def device_logins(draw):
    handles = [*NAMES, "guest", "abcdefgh"]
    devices = [b"", b"a", bytes(16), b"\xff" * 7, b"\x80" * 9]
    rows = [
        (
            _biased_choice(draw, handles),
            _biased_choice(draw, devices),
            _biased_choice(draw, DATES[:4], BAD_DATES),
            _biased_choice(draw, NAMES[:5]),
        )
        for _ in range(200)
    ]
    return {
        "handle": _TEXT,
        "device_key": _BYTES,
        "login_at": _TEXT,
        "channel": _TEXT,
    }, rows


def _generate_records(draw, count: int) -> list[tuple[int, bytes, bytes]]:
    """Generate (owner id, key, value) tuples: valid records, possibly mismatched reverse edges and malformed keys."""
    records = []
    for _ in range(count):
        src = draw.choice(IDS)
        dst = draw.choice(IDS)
        version = draw.choice(VERSIONS)
        edge_type = draw.choice([1, 1, 1, 2**30 - 1])
        rank = draw.choice([0, 0, 0, -1])
        value = _biased_choice(draw, VALUES, BAD_VALUES, share=0.7)
        edge_key, vertex_key = model.edge_key(
            src, edge_type, rank, dst, version
        ), model.vertex_key(src, edge_type - 1, version)
        boundary_type_bytes = struct.pack(
            "<I", draw.choice([0, 1, 2**30, 2**31, 2**31 + 1, 3 * 2**30, 3 * 2**30 + 1])
        )
        malformed_keys = [
            key[:12] + boundary_type_bytes + key[16:] for key in (edge_key, vertex_key)
        ] * 3
        malformed_keys += [
            b"",
            edge_key[:3],
            edge_key[:32],
            edge_key + b"\0",
            b"\2" + edge_key[1:],
            b"\1\xff\xff\xff" + vertex_key[4:],
        ]
        malformed_keys.append(
            model.edge_key(src, edge_type, rank, dst, version, partitions=64)
        )
        records.append(
            (
                src,
                _biased_choice(
                    draw,
                    [edge_key, edge_key, edge_key, vertex_key],
                    malformed_keys,
                    share=0.8,
                ),
                value,
            )
        )
        if draw.random() < 0.7:
            records.append(
                (
                    dst,
                    model.edge_key(dst, -edge_type, rank, src, version),
                    _biased_choice(draw, [value], VALUES),
                )
            )
    return records


def stored_records(draw):
    edge_chain = [
        (src, model.edge_key(src, 2, 0, src + 1), b"{}") for src in range(700, 706)
    ]
    edge_chain += [
        (src + 1, model.edge_key(src + 1, -2, 0, src), b"{}") for src in range(699, 706)
    ]
    hub_versions = [
        (
            HUB_VERTEX_ID,
            model.vertex_key(HUB_VERTEX_ID, 7, model.version(seconds)),
            draw.choice(VALUES[:2]),
        )
        for seconds in range(-30, 30)
    ]
    rows = []
    for i, (owner_id, key, value) in enumerate(
        _generate_records(draw, 500) + edge_chain + hub_versions
    ):
        folder_no = _biased_choice(draw, [model.partition(owner_id)], [0, 1])
        file_no = _biased_choice(draw, [model.shard(owner_id)], range(-1, 30))
        rows.append(
            (
                draw.choice([LONG_MIN, 1, 1, LONG_MAX]),
                folder_no,
                file_no,
                3 * i - 100,
                key,
                value,
            )
        )
    rows += [
        (7, 2, 4, row_no, model.vertex_key(1, tag_id), b"{}")
        for row_no, tag_id in enumerate([1, 2, 2])
    ]
    rows += [(7, 2, 5, 0, model.vertex_key(1, 2), b"{}"), (7, 2, 6, 0, b"short", b"{}")]
    location_schema = {
        "load_no": _LONG,
        "folder_no": _INT,
        "file_no": _INT,
        "row_no": _LONG,
    }
    return location_schema | {"rec_key": _BYTES, "rec_value": _BYTES}, rows


def pending_records(draw):
    rows = [
        (key, _biased_choice(draw, [value]))
        for _, key, value in _generate_records(draw, 300)
    ]
    return {"rec_key": _BYTES, "rec_value": _BYTES}, rows + rows[:20]


def vertex_requests(draw):
    vids_by_purpose = {
        "lookup": [HUB_VERTEX_ID, HUB_VERTEX_ID, 0, LONG_MIN, 31337, None],
        "erase": [0, 0, -1, 31337, None],
        "Erase": [HUB_VERTEX_ID],
    }
    vids_by_purpose |= {"extract": [700, 700, 258, 31337, None], None: [1]}
    requests = [
        (purpose, vid) for purpose, vids in vids_by_purpose.items() for vid in vids
    ]
    return {"request_id": _LONG, "purpose": _TEXT, "vid": _LONG}, [
        (i, *row) for i, row in enumerate(requests)
    ]


def id_dictionary(draw):
    rows = [
        (3, "account", b"a"),
        (4, "device", b""),
        (9, "account", b"gone"),
        (2**40, "sensor", b"guest"),
    ]
    return {"vid": _LONG, "kind": _TEXT, "natural_key": _BYTES}, rows


def _random_amount(draw):
    return draw.choice([None, -1.5, 2.0, 10.0, float("nan"), float("inf")])


def customer(draw):
    return {"c_custkey": _LONG, "c_acctbal": pa.float64()}, [
        (key, _random_amount(draw)) for key in range(-2, 4)
    ]


def orders(draw):
    rows = [
        (key, _biased_choice(draw, range(-2, 6), share=0.7), _random_amount(draw))
        for key in range(8)
    ]
    return {"o_orderkey": _LONG, "o_custkey": _LONG, "o_totalprice": pa.float64()}, rows


def part(draw):
    return {"p_partkey": _LONG, "p_retailprice": pa.float64()}, [
        (key, _random_amount(draw)) for key in range(4)
    ]


def lineitem(draw):
    def make_line_item():
        keys = [_biased_choice(draw, [-1, 0, 1]) for _ in range(3)]
        return (
            draw.randrange(3),
            *keys,
            _random_amount(draw),
            _biased_choice(draw, ["A", "N", ""]),
        )

    schema = {
        "l_orderkey": _LONG,
        "l_partkey": _LONG,
        "l_suppkey": _LONG,
        "l_linenumber": _INT,
    }
    return schema | {"l_quantity": pa.float64(), "l_returnflag": _TEXT}, [
        make_line_item() for _ in range(60)
    ]
