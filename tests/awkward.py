"""Synthetic data for a small retail chain, covering every data quality issue the jobs must handle.

All corrupted ids, codes and CSV lines below are synthetic.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

FIRST_DAY = date(2022, 11, 20)
N_DAYS = 430
HORIZON_START = FIRST_DAY + timedelta(N_DAYS)
NAN = float("nan")

# Ids that differ only in case, whitespace or Unicode normalization form, plus two whose
# UTF-16 sort order is the reverse of their code point order.
EDGE_CASE_IDS = [
    *("", " ", "NA", "Store_2", "store_2 ", "st\u00f6re", "sto\u0308re"),
    *("\uff5e", "\U0001f6d2"),
]
QUOTED_ID = 'store_5 ("rear", annex \\ #1)'

MALFORMED_HISTORY_LINES = [
    "",
    " ",
    ",,,,,,,",
    '"","","","","","","",""',
    '"NA",N/A,NaN,NULL,null,"null",NA,',
    "na,2024-02-29,1.0,007,-0,1.000,0.0,-1",
    "s,2024-01-01,9223372036854775807,-9223372036854775808,2147483647,-2147483648,0,0",
    "s,2024-01-01,-9223372036854775807,0,1,0,0,0",
    "s,2024-01-01,9223372036854775808,1,1,0,0,0",
    "s,2024-01-01,1,1,2147483648,0,0,0",
    "s,2024-01-01," + "0" * 60 + "5." + "0" * 60 + ",1,1,0,0,0",
    "s,2024-01-01,5." + "0" * 60 + "1,1,1,0,0,0",
    *(
        f"s,2024-01-01,{number},x,1,0,0,0"
        for number in (
            "1",
            "1.5",
            "1.",
            ".5",
            "+1",
            " 1",
            "1 ",
            "1e3",
            "\u0661",
            '"4,310"',
            "-",
        )
    ),
    *(
        f"s,{day},x,1,1,0,0,0"
        for day in (
            "2023-02-29",
            "2024-1-01",
            "01/02/2024",
            "2024-01-01 ",
            "2024-13-01",
            "2024",
        )
    ),
    "s,0000-01-01,1,1,1,0,0,0",
    "s,2024-01-01T00:00,1,1,1,0,0,0",
    "s;2024-01-01;1;1;1;0;0;0",
    "s,2024-01-01,1,1,1,0,0",
    "s,2024-01-01,1,1,1,0,0,0,",
    "s,2024-01-01,1,1,1,0,0,0" + ',"x"' * 5_000,
    '"s,2024-01-01,1,1,1,0,0,0',
    '"s"x,2024-01-01,1,1,1,0,0,0',
    's"x,2024-01-01,1,1,1,0,0,0',
    ' "s",2024-01-01,1,1,1,0,0,0',
    '"a"",""b",2024-01-01,"1",1,1,0,"""",0',
    '"' + 'long "" remark, ' * 3_000 + '",2024-01-01,1,1,1,0, a ,0',
    "\\,2024-01-01,1,1,1,0,\u5009\u5eab\U0001f6d2,0",
]


def _date_at_offset(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


def _make_day_flags(day: date) -> tuple[int, int, str, int]:
    holiday_codes = {(1, 1): "a", (5, 1): "a", (4, 10): "b", (12, 25): "c", (2, 2): "a"}
    state_holiday = holiday_codes.get((day.month, day.day), "0")
    is_open = int(day.weekday() < 6 and (state_holiday == "0" or day.year % 2 == 0))
    promo = int(day.toordinal() // 7 % 2 == 0 and day.weekday() < 5)
    return is_open, promo, state_holiday, int(day.month in (7, 8))


def _make_valid_row(
    rng: random.Random, store_id: str | None, day: date, base_sales: float
) -> tuple:
    is_open, promo, state_holiday, school_holiday = _make_day_flags(day)
    sales = is_open * round(base_sales * (1 + 0.3 * promo) * rng.lognormvariate(0, 0.3))
    return (
        store_id,
        day,
        sales,
        sales // 9 + is_open * rng.randrange(9),
        is_open,
        promo,
        state_holiday,
        school_holiday,
    )


def _corrupt_row(rng: random.Random, row: tuple, error_rate: float) -> tuple:
    replacements_by_column = (
        [None],
        [None],
        [None, -40, 0, 250_000],
        [None, -1, 12],
        [None, 0, 1, 2],
        [None, 2, 10, -1],
        [None, "", "A", "a ", "0.0", "b"],
        [None, 3],
    )
    return tuple(
        rng.choice(choices) if rng.random() < error_rate else v
        for v, choices in zip(row, replacements_by_column)
    )


def history() -> list[tuple]:
    rng = random.Random(1)

    def make_random_rows(
        store_id: str | None, offsets: range, base_sales: float, error_rate: float
    ) -> list[tuple]:
        sampled_offsets = (offset for offset in offsets if rng.random() >= error_rate)
        return [
            _corrupt_row(
                rng,
                _make_valid_row(rng, store_id, _date_at_offset(offset), base_sales),
                error_rate,
            )
            for offset in sampled_offsets
        ]

    def make_fixed_rows(
        store_id: str, sales: list[int | None], is_open: int = 1, start_offset: int = 0
    ) -> list[tuple]:
        daily_sales = enumerate(sales, start=start_offset)
        return [
            (
                store_id,
                _date_at_offset(offset),
                amount,
                7 + offset % 2,
                is_open,
                0,
                "0",
                0,
            )
            for offset, amount in daily_sales
        ]

    all_offsets = range(N_DAYS)
    rows = [
        # Skewed key: several outlets share one store id, and one row is heavily duplicated.
        *(
            row
            for base_sales in (800, 5_000, 9_000)
            for row in make_random_rows("store_1", all_offsets, base_sales, 0.02)
        ),
        *[("store_1", _date_at_offset(425), 4_000, 400, 1, 0, "0", 0)] * 300,
        *make_random_rows("store_2", all_offsets, 3_000, 0),
        *make_random_rows("store_10", range(0, 100), 7_000, 0.05),
        *make_random_rows("store_10", range(300, N_DAYS), 11_000, 0.05),
        *make_random_rows("store_379", all_offsets, 4_000, 0.03),
        *make_random_rows("overlapping", range(380, N_DAYS + 10), 2_000, 0),
        *make_random_rows(None, range(120), 6_000, 0.1),
        *make_random_rows(QUOTED_ID, range(20), 500, 0.1),
        *(
            row
            for store_id in EDGE_CASE_IDS
            for row in make_random_rows(store_id, range(400, 418), 900, 0.03)
        ),
        *make_random_rows("refitted", range(0, 30), 2_500, 0),
        *make_fixed_rows("refitted", [0] * 150, is_open=0, start_offset=30),
        *make_fixed_rows("refitted", [5], start_offset=170),
        *make_random_rows("refitted", range(180, 200), 3_500, 0),
        *make_fixed_rows("constant", [1_234] * 70),
        *make_fixed_rows("twin", [77] * 70),
        *make_fixed_rows("silent", [None] * 30),
        *make_fixed_rows("refunding", [-10 - n for n in range(30)]),
        *make_fixed_rows("symmetric", [10] * 30 + [50] * 30 + [10] * 30),
        *make_fixed_rows(
            "long_tail",
            [100, 101, 102, 103] * 2 + [round(100 + 1.7**n) for n in range(22)],
        ),
        *make_fixed_rows("single", [9]),
        ("st\u00f6re_379 (annex)", _date_at_offset(3), 5, 1, 1, 0, "0", 0),
        ("store_10", _date_at_offset(-90), 5, 1, 1, 0, "0", 0),
        ("store_10", _date_at_offset(150), 5, 1, 1, 0, "0", 0),
        ("undated", None, 5, 1, 1, 0, "0", 0),
        ("ancient", date(1969, 12, 30), 5, 1, 1, 0, "0", 0),
        ("ancient", date(1970, 1, 2), 6, 1, 1, 1, "0", 0),
        *[(None,) * 8] * 2,
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def make_horizon_rows() -> list[tuple]:
    rng = random.Random(2)
    store_ids = [
        "store_1",
        "store_10",
        "store_379",
        "overlapping",
        "constant",
        "silent",
        "refunding",
    ]
    store_ids += ["single", "opening", "opening_unlisted", "", None]
    days = [HORIZON_START + timedelta(offset) for offset in range(21)]
    rows = [
        _corrupt_row(rng, _make_valid_row(rng, store_id, day, 0), 0.12)
        for store_id in store_ids
        for day in days
    ]
    rows += rng.sample(rows, 12)
    rows += [_make_valid_row(rng, "store_2", day, 0) for day in days]
    rows += [
        (store_id, days[n], 0, 0, None, 0, "0", 0)
        for store_id in store_ids
        for n in (1, 4)
    ]
    rows += [("store_1", days[2], 0, 0, None, 1, "0", 0)] * 120
    rows += [("undated", None, 0, 0, None, 0, "0", 0)]
    return [(store_id, day, None, *flags) for store_id, day, _, _, *flags in rows]


def stores() -> list[tuple]:
    return [
        ("store_1", "a", "a", 1_200.0),
        ("store_1", "d", "c", 75_860.0),
        ("store_1", "a", "a", None),
        ("store_2", "a", "c", 20.0),
        ("store_10", "c", "c", 655.5),
        ("store_10", "c", "c", 655.5),
        ("store_379", "d", "a", NAN),
        ("store_379", "d", "a", None),
        ("constant", None, "a", 0.1),
        ("refitted", "A ", None, 0.0),
        ("opening", "d", "c", 3_000.0),
        ("opening", "a", "c", 4_000.0),
        ("opening", "", None, 4_000.0),
        ("never_seen", "b", "b", 90.0),
        (QUOTED_ID, "b", 'b, "wide"', 12_345_678.0),
        ("", "", "", -5.0),
        (None, "b", "b", 410.0),
        (None, None, None, None),
    ]


def make_report_rows() -> list[tuple]:
    rng = random.Random(3)
    store_ids = ["store_1"] * 4 + [
        "store_2",
        "store_10",
        "store_379",
        "constant",
        "opening",
        "",
    ]
    rows = []
    for report_id in rng.sample(range(10_000), 400):
        day = _date_at_offset(
            rng.choice(
                [rng.randrange(N_DAYS - 8, N_DAYS + 12), rng.randrange(240, 330)]
            )
        )
        received_at = datetime(2024, 1, 24) + timedelta(
            hours=rng.randrange(60), minutes=59
        )
        sales_row = _corrupt_row(
            rng, _make_valid_row(rng, rng.choice(store_ids), day, 4_000), 0.06
        )
        rows.append((report_id, received_at, *sales_row))
    duplicate_report = (
        10_000,
        datetime(2024, 1, 20),
        "store_1",
        _date_at_offset(425),
        None,
        3,
        0,
        0,
        "0",
        0,
    )
    rows += rng.sample(rows, 30) + [duplicate_report] * 200
    rng.shuffle(rows)
    return rows


def csv_line(values: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        "NaN" if v != v else v for v in values
    )
    return buffer.getvalue()


def make_line_rows(
    files: dict[str, list[str]], extra_rows: list[tuple] = ()
) -> list[tuple]:
    numbered_lines = [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    return [
        (line_id, *line) for line_id, line in enumerate([*numbered_lines, *extra_rows])
    ]


def write_input_files(base_dir: Path, files: dict[str, list[str]]) -> str:
    """Write the files under ``base_dir`` with CRLF line endings."""
    for file_name, lines in files.items():
        (base_dir / file_name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / file_name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    return str(base_dir)


HISTORY_HEADER = "store_id,date,sales,customers,open,promo,state_holiday,school_holiday"
HORIZON_HEADER = HISTORY_HEADER.replace("sales,", "")
STORES_HEADER = "store_id,store_type,assortment,competition_distance"


def make_history_files() -> dict[str, list[str]]:
    lines = [csv_line(row) for row in history()[:900]]
    return {
        "north/history_1.csv": [HISTORY_HEADER, *lines[:700]],
        "south east/history+[2]%.csv": [HISTORY_HEADER, *lines[700:]],
        "north/history_broken.csv": [HISTORY_HEADER, *MALFORMED_HISTORY_LINES],
        "history_header_only.csv": [HISTORY_HEADER],
    }


def make_horizon_files() -> dict[str, list[str]]:
    rows = [
        (*row[:3], row[3] and float(row[3]), *row[4:]) for row in make_horizon_rows()
    ]
    return {
        "north/future.csv": [
            HORIZON_HEADER,
            *map(csv_line, rows),
            "s,2024-01-24,,0.5,0,0,0",
        ]
    }


def make_store_files() -> dict[str, list[str]]:
    return {
        "north/stores.csv": [
            STORES_HEADER,
            *map(csv_line, stores()),
            "s,a,a,1e3",
            "s,a,a",
        ]
    }


def tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    header_edge_cases = [
        ("no_header.csv", 2, "1,2"),
        ("no_header.csv", 0, "a,b"),
        ("empty_header.csv", 1, ""),
        ("empty_header.csv", 1, "a"),
        ("empty_header.csv", 2, "1"),
        ("bad_header.csv", 1, '"a,b'),
        ("two_headers.csv", 1, '"a ""x""",,NA,d'),
        ("two_headers.csv", 1, "ignored"),
        ("two_headers.csv", 2, "1,NA,1,1"),
        ("two_headers.csv", 2, '"-2",,99999999999999999999,x'),
    ]
    return {
        "store_days": history(),
        "future_days": make_horizon_rows(),
        "store_meta": stores(),
        "day_reports": make_report_rows(),
        "history_lines": make_line_rows(make_history_files(), header_edge_cases),
        "future_lines": make_line_rows(make_horizon_files()),
        "meta_lines": make_line_rows(make_store_files()),
    }
