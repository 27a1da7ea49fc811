"""Personal data against plain matching with Python's expressions. All names, numbers and addresses are made up for the test."""

import re

from tidewater.llm import personal_data

TEXTS = [
    None, "", "a@b.c_d@e.f x@y.z@w.v a@b a@b.c..d@e..f é@b.co", "1.2.3.4.5.6.7.8 999.1.1.1 0001.02.3.4 12.3.4 256.1.2.3",
    "4111 1111 1111 1111 x 4111-1111-1111-1112 41111111111111111111 1 2", "+49 30 1234567 +1 (017) 555-7713 +12 3 +1234567890123456 ++49-(30)-99",
    "日本 +4 5 6 7 8 9 0 1  a@b.co, 4111111111111111", "a@b.co" * 3]


def luhn(number):
    total = 0
    for i, c in enumerate(reversed(number)):
        total += int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c))))
    return total % 10 == 0


def digits(value):
    return re.sub("[^0-9]", "", value)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(n) <= 255 for n in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
}


def test_spans_are_those_of_plain_matching(spark):
    rows = [(i % 6, t, "mine") for i, t in enumerate(TEXTS)] + [(None, TEXTS[2], None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, kind string")).collect()
    want = [(i, [(k, m.start(), m.end()) for k, (p, accepts) in PLAIN.items() for m in re.finditer(p, t or "") if accepts(m[0])])
            for i, t, _ in rows]
    assert sum(len(spans) for _, spans in want) > 15
    assert sorted((str(r.doc_id), [tuple(s) for s in r.base]) for r in found) == sorted((str(i), spans) for i, spans in want)
    assert not any(r.added for r in found)


def test_long_texts_take_linear_time(spark):
    text = "9" * 200_000 + " " + "a." * 100_000 + "@" + "b." * 100_000 + "c " + "+1" + " " * 100_000
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.kind, s.end - s.start) for s in row.base] == [("email", 400_002)]


def test_contexts_reveal_unseen_numbers(spark):
    seeds = [(i, f"Please call me at +49 30 555{i:04d} today.") for i in range(20)]
    unseen = [(100, "She said: call me at 030/5550199 soon."), (101, "Order no. of the 12345678 kind, and 030/5550199 again."), (102, None)]
    rows = personal_data.find_personal_data(spark.createDataFrame(seeds + unseen, "doc_id long, text string")).collect()
    texts = dict(unseen)
    added = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.added] for r in rows if r.added}
    assert added == {100: [("phone_like", "030/5550199")], 101: [("phone_like", "030/5550199")]}


def test_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
