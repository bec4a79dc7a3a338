"""Small hand-built inputs with the awkward cases spelled out.

All names, addresses and ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from amity.sources.tables import LINE_TABLE_SCHEMA

T0 = dt.datetime(2026, 1, 1, 3, 0, 0)

# User 2's list ends in a comma, user 5's is empty, user 11 lists 0 and 1
# who do not list 11 back, and 8's only friend has no profile.
ADJACENCY = [
    "0\t1,2,3,10",
    "1\t0,2,3,10",
    "2\t0,1,10,",
    "3\t0,1,4",
    "4\t3",
    "5\t",
    "6\t7",
    "7\t3",
    "8\t10",
    "10\t0,1,2",
    "11\t0,1",
]

# Profile 6 has an empty birth date (nine fields once trailing empties go)
# and profile 10 has a comma in its address (eleven fields); both are
# rejected.  User 4's date does not parse and user 7's rolls over.
PROFILES = [
    "0,Ann,Ash,1 Oak St,Austin,Texas,73301,US,ann0,1/15/1990",
    "1,Bo,Birch,2 Elm St,Boise,Idaho,83701,US,bo1,06/30/1980",
    "2,Cy,Cedar,3 Fir St,Salem,Oregon,97301,US,cy2,1/3/2000",
    "3,Di,Dale,4 Ash St,Reno,Nevada,89501,US,di3,12/31/1950",
    "4,Ed,Elm,5 Bay St,Provo,Utah,84601,US,ed4,unknown",
    "6,Flo,Fern,6 Yew St,Tampa,Florida,33601,US,flo6,",
    "7,Gus,Glen,7 Pine St,Macon,Georgia,31201,US,gus7,13/32/1969",
    "10,Hal,Holt,Apt 8, Main St,Dover,Delaware,19901,US,hal10,5/5/1975",
]

AS_OF = "2020-01-01"

# pair -> (mutual friends, labels)
EXPECTED_PAIRS = {
    (0, 1): ([2, 3, 10], [(2, "Cy", "Oregon"), (3, "Di", "Nevada")]),
    (0, 2): ([1, 10], [(1, "Bo", "Idaho")]),
    (0, 10): ([1, 2], [(1, "Bo", "Idaho"), (2, "Cy", "Oregon")]),
    (1, 2): ([0, 10], [(0, "Ann", "Texas")]),
    (1, 10): ([0, 2], [(0, "Ann", "Texas"), (2, "Cy", "Oregon")]),
    (2, 10): ([0, 1], [(0, "Ann", "Texas"), (1, "Bo", "Idaho")]),
    (0, 3): ([1], [(1, "Bo", "Idaho")]),
    (1, 3): ([0], [(0, "Ann", "Texas")]),
    (0, 11): ([], []),
    (1, 11): ([], []),
    (3, 4): ([], []),
    (3, 7): ([], []),
    (6, 7): ([], []),
    (8, 10): ([], []),
}

EXPECTED_AGES = {0: 29, 1: 39, 2: 20, 3: 69, 4: 0, 7: 49}

# rank order: (user_id, address, city, state, min_friend_age)
EXPECTED_YOUNGEST = [
    (4, "5 Bay St", "Provo", "Utah", 69),
    (7, "7 Pine St", "Macon", "Georgia", 69),
    (6, None, None, None, 49),
    (2, "3 Fir St", "Salem", "Oregon", 29),
    (11, None, None, None, 29),
    (0, "1 Oak St", "Austin", "Texas", 20),
    (1, "2 Elm St", "Boise", "Idaho", 20),
    (10, None, None, None, 20),
    (3, "4 Ash St", "Reno", "Nevada", 0),
]


def line_rows(lines: list[str], src_file: str, start: dt.datetime = T0) -> list[tuple]:
    return [(src_file, start, i + 1, line) for i, line in enumerate(lines)]


def line_table(spark, lines: list[str], src_file: str = "adj/2026-01-01-snapshot/part-0.txt"):
    return spark.createDataFrame(line_rows(lines, src_file), LINE_TABLE_SCHEMA)
