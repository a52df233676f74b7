"""Personal data in texts against plain regular expressions, and proposed spans by their context.

All addresses, card and phone numbers are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from serieslake.llm import personal_data, queries
from serieslake.llm.storage import Workspace

SCHEMA = "doc_id long, text string, lang string, spans string, kind string, row int"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        odd = sum(int(d) for d in digits[-1::-2])
        even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
        return 12 <= len(digits) <= 19 and (odd + even) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[str]:
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}")
             for i, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if holds(kind, m[0])]
    return [s for _, _, s in sorted(found)]


def texts() -> list[str | None]:
    rng = random.Random(8)
    pieces = ["a.b@c-d.example.org", "x@y", "+d@e.f", "é", "😀", " ", " ", "\n", ".", "-", "+", "(", ")", "@", "￿",
              "10.20.30.40", "300.1.1.1", "007.8.9.10", "1.2.3", "4539578763621486", "4539 5787 6362 1486", "4539578763621487",
              "+1 (509) 555-6973", "+49 30 1234567", "+1", "12", "7", "abc", "509-555-6973", "0" * 25]
    rows = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 14))) for _ in range(1500)]
    return [*rows, None, "", rows[0], rows[0], "a" * 9000, "1" * 9000, "a@b" + ".c" * 5000,
            "+1" + " " * 100_000 + "2", "+1 509 555 6973 " * 3000, "1 " * 100_000]


def test_fixed_rules_equal_plain_patterns(spark):
    path = Workspace(spark, "personal-data-tests").folder
    rows = [(i % 1400, t, "en", "x", "y", 1) for i, t in enumerate(texts())]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    got = queries.document_personal_data(spark, path)
    assert got.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    got = got.collect()
    wanted = []
    for i, text, *_ in rows:
        spans = plain_spans(text)
        counts = [sum(s.startswith(kind) for s in spans) for kind in PLAIN]
        wanted.append((i, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()))
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted(wanted, key=key)
    base = {(w[0], w[-1]) for w in wanted}
    for r in got:
        assert (r.doc_id, r.base_sha256) in base
        starts = [int(s.split(":")[1]) for s in r.spans.split(",") if s]
        assert starts == sorted(starts)


def test_votes_find_further_spans_and_leave_other_numbers(spark):
    rng = random.Random(2)
    number = lambda *sizes: [str(rng.randint(2 * 10 ** (n - 1), 10**n - 1)) for n in sizes]
    rows, personal = [], {}
    for i in range(900):
        kind = i % 6
        text = {
            0: "please call me at +1 {} {} {} today".format(*number(3, 3, 4)),
            1: "my phone is ({}) {}-{} thanks".format(*number(3, 3, 4)),
            2: "see order {} {} {} {} in the list".format(*number(2, 4, 2, 3)),
            3: "contact ann{}@mail.example.com now".format(*number(2)),
            4: "contact bob{} (at) mail (dot) com now".format(*number(2)),
            5: "nothing of the kind here",
        }[kind]
        rows.append((i, text, "en", None, None, 1))
        personal[i] = kind in (0, 1, 3, 4)
    found = personal_data.find(spark.createDataFrame(rows, SCHEMA), Workspace(spark, "personal-data-tests"))
    assert {r.id: bool(r.spans) for r in found.collect()} == personal


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None, None)], [(1, "plain words", "en", "", "", 1)],
                                  [(1, "a" * 2_000_000, "en", "", "", 1), (2, "1" * 2_000_000, "en", "", "", 1)]])
def test_texts_without_spans(spark, rows):
    found = personal_data.find(spark.createDataFrame(rows, SCHEMA), Workspace(spark, "personal-data-tests"))
    assert sorted(map(tuple, found.collect())) == [(r[0], []) for r in rows]  # in any order
