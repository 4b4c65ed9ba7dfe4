"""Proposed mates fit, name each other, and leave nobody who could still be paired.

All users are made up for the test.
"""

from __future__ import annotations

import itertools
import random

from habitlake import schemas
from habitlake.plans.matching import CLASSES, match_waiting_users, proposed_mates

SEX = {"male": "male", "м": "male", "female": "female", "ж": "female"}


def fit(a: dict, b: dict) -> bool:
    """The rule for two users, stated plainly."""
    accepts = lambda x, y: x["wish"] not in ("male", "female") or x["wish"] == SEX.get(y["sex"])
    return bool(a["category"]) and a["category"] == b["category"] and accepts(a, b) and accepts(b, a)


def check(users: dict[str, dict], rows: list) -> int:
    mates = {r.user_id: r.mate_id for r in rows}
    assert len(rows) == len(mates) and set(mates) == set(users)
    for user, mate in mates.items():
        assert mate is None or mate != user and mates[mate] == user and fit(users[user], users[mate])
    left = [users[u] for u, m in mates.items() if m is None]
    assert not any(fit(a, b) for a, b in itertools.combinations(left, 2))
    return len(mates) - len(left)


def test_users_of_an_export(spark, tmp_path):
    chance = random.Random(5)
    users = {str(i): {"sex": chance.choice([*SEX, "?"]), "wish": chance.choice(["male", "female", "any"]),
                      "category": chance.choice(["sport", "sport", "sport", "books", ""])} for i in range(600)}
    blank = dict.fromkeys(schemas.USER_SHEET_COLUMNS)
    row = lambda i, u, **more: {**blank, "source_file": "b.xlsx", "user_id": f" {i}", "sex": f" {u['sex'].upper()}", "habit_mate_sex": u["wish"],
                                "habit_category": u["category"].title() + " ", "time_find_start": "2024-01-01", **more}
    rows = [row(i, u) for i, u in users.items()]
    rows += [row("1", users["1"], sex=None, time_find_start=" "), *rows[:50]]  # copies, and a poorer row of a user
    rows += [row("paired", users["1"], mate_id="7"), row("idle", users["1"], time_find_start=None), row("old", users["1"], source_file="a.xlsx")]
    spark.createDataFrame([[r[c] for c in schemas.USER_SHEET_COLUMNS] for r in rows], schemas.USER_SHEET).write.parquet(f"{tmp_path}/user_sheet.parquet")
    first = match_waiting_users(spark, str(tmp_path)).collect()
    assert check(users, first) > 400
    assert {r.habit_category for r in first} == {"sport", "books", None}
    assert sorted(first, key=str) == sorted(match_waiting_users(spark, str(tmp_path)).collect(), key=str)


def test_every_mixture_of_two_classes(spark):
    names = ["male", "female", "?"]
    users, rows = {}, []
    for (a, b), (m, n) in itertools.product(itertools.combinations_with_replacement(range(9), 2), [(1, 1), (2, 1), (1, 2)]):
        category = f"{a}{b}{m}{n}"
        for i, kind in enumerate([a] * m + [b] * n):
            users[f"{category}-{i}"] = {"sex": names[kind // 3], "wish": CLASSES[kind][1], "category": category}
            rows.append((f"{category}-{i}", category, kind))
    check(users, proposed_mates(spark.createDataFrame(rows, "user_id string, habit_category string, kind int")).collect())


def test_nobody_waits(spark):
    assert proposed_mates(spark.createDataFrame([], "user_id string, habit_category string, kind int")).collect() == []
