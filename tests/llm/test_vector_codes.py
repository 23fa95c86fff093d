"""Whole-number product quantisation against plain searches."""

import numpy as np
import pytest

from patitas.llm.vector_codes import codebook_digest, compress_vectors, nearest, restored, transformed

SCHEMA = "vec_id bigint, embedding array<float>, label int, code int"


def plainly(rows, parts, entries, rounds):
    """Codes, errors and codebooks by the definition, entry by entry."""
    x = np.floor(256 * np.array(rows, float)).astype(np.int64).reshape(len(rows), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()

    def assigned():
        distance = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        return distance.argmin(2), distance.min(2).sum(1)

    for _ in range(rounds):
        codes, _ = assigned()
        for part in range(parts):
            for entry in range(books.shape[1]):
                own = x[codes[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)
    return *assigned(), books


@pytest.mark.parametrize("width", [1, 3, 4, 6, 16])
def test_nearest_is_exact_with_ties(width):
    draw = np.random.default_rng(width)
    rows, entries = draw.integers(-4, 5, (500, width)), draw.integers(-4, 5, (40, width))
    distance = ((rows[:, None] - entries[None]) ** 2).sum(2)
    entry, best = nearest(transformed(rows), transformed(entries))
    assert (entry == distance.argmin(1)).all()
    assert (best == distance.min(1) * transformed(rows).shape[1]).all()


def test_coefficients_come_by_sign_changes():
    assert (transformed(np.eye(4, dtype=np.int64)).T == [[1, 1, 1, 1], [1, 1, -1, -1], [1, -1, -1, 1], [1, -1, 1, -1]]).all()


def test_codes_match_the_definition(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(0, 0.2, (300, 24)).astype(np.float32)
    vectors[40:60] = vectors[3]
    rows = [(i, v.tolist(), i % 3 or None, 5) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)  # has a column that is named like a result
    coded, books = compress_vectors(table, parts=4, entries=10, rounds=2)
    codes, errors, expected = plainly(vectors, 4, 10, 2)
    assert (books == expected).all()
    got = coded.orderBy("vec_id").collect()
    assert [r.code for r in got] == [bytes(c.tolist()).hex() for c in codes]
    assert [r.error for r in got] == errors.tolist()
    near = restored(got[5].code, books)
    assert near.shape == (24,) and np.abs(near - vectors[5]).max() < 1


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 2.0, 3.0], 1, 0),
        (1, [1.0, 2.0, 3.0], 1, 0),
        (None, [0.0], 1, 0),
        (2, None, 1, 0),
        (3, [1.0, None, 0.0], 1, 0),
        (4, [float("nan"), 0.0, 0.0], 1, 0),
        (5, [float("-inf"), 0.0, 0.0], 1, 0),
        (6, [3e38, -3e38, 0.0], None, 0),
        (7, [], None, 0),
    ]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=3, rounds=1)
    got = coded.collect()
    assert sorted(r.vec_id or 0 for r in got) == [0, 1, 1, 6, 7]
    assert all(r.error >= 0 for r in got) and books.shape == (2, 3, 2)
    assert len({r.code for r in got if r.vec_id == 1}) == 1


def test_empty_table(spark):
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and codebook_digest(books)
