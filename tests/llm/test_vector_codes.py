"""Vector codes against a plain version of the same rounds."""

import numpy as np

from tidewater.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors, parts, entries, rounds):
    x = np.floor(np.array(vectors, np.float32).astype(float) * vector_codes.SCALE).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].copy()
    for i in range(rounds + 1):
        far = ((x[:, None] - books[None]) ** 2).sum(3)
        codes = far.argmin(1)
        if i == rounds:
            return codes, far.min(1).sum(1), books.transpose(1, 0, 2)
        for p in range(parts):
            for e in set(codes[:, p]):
                chosen = x[codes[:, p] == e, p]
                books[e, p] = chosen.sum(0) // len(chosen)


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 8)).round(1)  # coarse, so that distances tie
    points[100:200] = points[7]
    rows = [(i, [float(v) for v in p], i % 3 or None, "mine") for i, p in enumerate(points)]
    odd = [(900, None, 1, None), (901, [float("nan")] * 8, 1, None), (902, [None] * 8, 1, None), (903, [float("-inf")] * 8, None, None)]
    frame = spark.createDataFrame(odd + rows[::-1], SCHEMA)
    codes, books = vector_codes.compress(frame, keep=("label",), parts=4, entries=5, rounds=3)
    want, errors, want_books = plain_codes(points, 4, 5, 3)
    assert (books == want_books).all()
    found = sorted((r.vec_id, list(r.code), r.error, r.label) for r in codes.collect())
    assert found == [(i, want[i].tolist(), errors[i], rows[i][2]) for i in range(300)]


def test_few_and_no_vectors(spark):
    none = spark.createDataFrame([(1, None, None, None)], SCHEMA)
    codes, books = vector_codes.compress(none)
    assert codes.count() == 0 and books.size == 0
    codes, books = vector_codes.compress(spark.createDataFrame([(5, [1.0] * 8, 1, ""), (5, [1.0] * 8, 1, "")], SCHEMA))
    assert [(r.vec_id, r.code, r.error) for r in codes.collect()] == [(5, bytes(8), 0)] * 2 and books.shape == (8, 2, 1)
