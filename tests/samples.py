"""Test input data. All teams, results, tips and malformed files here are synthetic."""

import datetime
import itertools
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from matchlytics.schemas import TABLES

NAMES = [
    "Busy Town",
    "busy town",
    " Busy Town",
    "Busy Twon",
    "Café Rovers",
    "Cafe\u0301 Rovers",
    'The "Owls", Old Quarter',
    "Back\\slash",
    "Two\nLines",
    "NA",
    "",
    "#1",
    "～ Wave",
    "\U0001f981 Lions",
    "home edge",
    "Long " * 60,
]

HEADER = "date,home_team,away_team,home_score,away_score,tournament"

# Lines of an uploaded file, mapped to their expected validation status.
UPLOADED_LINES = {
    "2020-01-05,A,B,1,0,Cup": "ok",
    '2020-01-05,"A, the ""Owls""", B ,2.0,-1,': "ok",
    '"2020-02-29",A,B,"NA","",NA': "ok",
    "2020-01-05,A,B,-2147483648,007,Cup": "ok",
    "2020-01-05,A,B,1,0": "malformed",
    "2020-01-05,A,B,1,0,Cup,extra": "malformed",
    '2020-01-05,"A,B,1,0,Cup': "malformed",
    '2020-01-05,"A"x,B,1,0,Cup': "malformed",
    '2020-01-05,A "Owls",B,1,0,Cup': "malformed",
    " ": "malformed",
    "2019-02-30,A,B,1,0,Cup": "bad_date",
    "2019-2-3,A,B,1,0,Cup": "bad_date",
    " 2019-02-03,,B,x,0,Cup": "bad_date",
    HEADER: "bad_date",
    "2020-01-05,NA,B,x,0,Cup": "missing_team",
    '2020-01-05,A,"",1,0,Cup': "missing_team",
    "2020-01-05,A,B,1.5,0,Cup": "bad_score",
    "2020-01-05,A,B,1,2147483648,Cup": "bad_score",
    "2020-01-05,A,B,+1,0,Cup": "bad_score",
    "2020-01-05,A,B,1 ,0,Cup": "bad_score",
    "2020-01-05,A,B,2.00,0,Cup": "bad_score",
}

# Ten matches whose expected ratings, ranks and form are hard-coded in the tests.
TEN_MATCHES = [
    ("2001-06-01", "T0", "T1", 2, 0),
    ("2002-01-10", "T2", "T3", 1, 1),
    ("2002-02-10", "T3", "T0", 0, 3),
    ("2002-03-10", "T1", "T0", 1, 0),
    ("2002-03-10", "T0", "T2", 2, 2),
    ("2002-04-10", "T0", "T1", 1, 0),
    ("2002-04-10", "T0", "T3", 0, 1),
    ("2003-01-10", "T0", "T2", None, None),
    ("2003-02-10", "T1", "T0", 0, 4),
    ("2003-03-10", "T0", "T4", 1, 0),
]

_FIRST_ID = 2**40
_POOLS = [-7, -7, -7, 2**40]
_START = datetime.datetime(2020, 1, 1)


def results(spark: SparkSession, matches: list[tuple]) -> DataFrame:
    """Build one pool's raw matches from (date, home, away, home score, away score), IDs from 1."""
    rows = [
        (
            match_id,
            1,
            datetime.date.fromisoformat(day),
            *rest,
            "Cup",
            None,
            None,
            False,
            _START,
        )
        for match_id, (day, *rest) in enumerate(matches, 1)
    ]
    return create_df(spark, "raw_matches", rows)


def create_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(as_arrow(table_name, rows), TABLES[table_name])


def as_arrow(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(TABLES[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(
    out_dir: Path, tables: dict[str, list[tuple]], base_dir: str | None = None
) -> str:
    """Write each table as Parquet, prepending the same table's rows from ``base_dir`` if given."""
    for name, rows in tables.items():
        table = as_arrow(name, rows)
        if base_dir:
            base_table = pq.read_table(
                f"{base_dir}/{name}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, out_dir / f"{name}.parquet")
    return str(out_dir)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every input table that satisfy only its minimal data contract."""
    rng = random.Random(5)
    dates = [
        datetime.date(1999, 12, 31) + datetime.timedelta(365 * n) for n in range(27)
    ]
    dates += [day + datetime.timedelta(1) for day in dates] + [
        datetime.date(1066, 10, 14)
    ]

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_team():
        return maybe_null(NAMES[0] if rng.random() < 0.35 else rng.choice(NAMES))

    def random_timestamp():
        return _START + datetime.timedelta(
            days=rng.choice([0, 400, 1460, 1461, 1462, 2000])
        )

    def make_result(offset):
        scores = (
            maybe_null(rng.choice([0, 0, 1, 1, 2, 3] * 9 + [-1, 38, 2**31 - 1]))
            for _ in "ha"
        )
        match_fields = (
            _FIRST_ID + offset,
            rng.choice(_POOLS),
            maybe_null(rng.choice(dates)),
            random_team(),
            random_team(),
        )
        return (
            *match_fields,
            *scores,
            maybe_null(rng.choice(["Cup", "cup", "", "NA"])),
        )

    def random_prob():
        return maybe_null(
            rng.choice([0.0, 1.0, 0.25, 0.25, 0.0625, 0.5, -1.0, 45.0, rng.random()])
        )

    def add_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def random_match_offset():
        return rng.choice([3, rng.randrange(330), rng.randrange(330)])

    def make_ranked_match(offset):
        *result_fields, tournament = make_result(offset)
        return (
            *result_fields,
            *(maybe_null(float(rng.randint(1, 9))) for _ in "ha"),
            tournament,
        )

    ids = range(_FIRST_ID, _FIRST_ID + 120)
    raw_rows = [
        (*make_result(n), None, None, maybe_null(n % 4 == 0), random_timestamp())
        for n in range(300)
    ]
    raw_rows.append(
        (-1, -1, None, None, None, None, None, None, None, None, None, _START)
    )
    raw_rows.append(
        (-2, -2, dates[9], "Alone", "Alone", 1, 0, "Cup", None, None, None, _START)
    )
    updates = [
        (i, random_timestamp(), rng.random() < 0.2, *make_result(random_match_offset()))
        for i in ids
    ]
    tips = [
        (
            i,
            _FIRST_ID + random_match_offset(),
            rng.choice("aA"),
            random_timestamp(),
            random_prob(),
            random_prob(),
            random_prob(),
        )
        for i in ids
    ]
    bodies = [
        None,
        "",
        HEADER,
        "\n".join([HEADER, *UPLOADED_LINES]),
        "\ufeff" + "\r\n\r\n".join([HEADER, *UPLOADED_LINES]) + "\r\n",
        '"tournament",x,away_score,home_score,away_team,home_team,date\nCup,,0,1,B,A,2020-01-05',
        "date,home_team,away_team\n2020-01-05,A,B",
        f"\n{HEADER}\n2020-01-05,A,B,1,0,Cup",
        f'{HEADER}\n2020-01-05,"Two\r\n\nLines",B,1,0,"A\nCup"\n2020-01-05,A,B,1,0,"Cup\n',
        "\ufeff",
    ]
    brackets = _build_edge_case_brackets()
    ties = itertools.product(
        sorted({row[0] for row in brackets}), range(-1, 17), range(17)
    )
    return {
        "raw_matches": rng.sample(raw_rows, len(raw_rows)),
        "ranked_matches": [make_ranked_match(n) for n in range(300)],
        "result_updates": add_duplicates(updates),
        "result_files": [
            (-n, 1, "x.csv", _START, body) for n, body in enumerate(bodies, 1)
        ],
        "match_tips": add_duplicates(tips),
        "matchups": add_duplicates(
            [
                (
                    i,
                    rng.choice([*_POOLS, -99]),
                    random_team(),
                    random_team(),
                    random_timestamp(),
                )
                for i in ids
            ]
        ),
        "brackets": brackets,
        "tie_odds": add_duplicates(
            [(*tie, random_prob(), random_prob()) for tie in ties if rng.random() < 0.8]
        ),
    }


def _build_edge_case_brackets() -> list[tuple]:
    """Build three valid brackets, followed by one for each kind of validation failure."""
    team_lists = [
        NAMES,
        ["Busy Tow", "BUSY TOWN ", "Nobody", "N"],
        ["Long " * 59 + "Lung", "Cafe Rovers"],
        NAMES[:6],
        ["A", "B", "C", None],
        ["A", "B", "C", "A"],
    ]
    rows = [
        (-bracket_no, _POOLS[0], pair_no, *teams[2 * pair_no : 2 * pair_no + 2])
        for bracket_no, teams in enumerate(team_lists, 1)
        for pair_no in range(len(teams) // 2)
    ]
    return rows + [
        (-7, 1, 0, "A", "B"),
        (-7, 2, 1, "C", "D"),
        (-8, 1, 0, "A", "B"),
        (-8, 1, 0, "A", "B"),
        (-9, 1, 2**31 - 1, "A", "B"),
    ]
