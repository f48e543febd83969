"""Vector codes against plain search over all entries, on vectors made up for the test."""

import hashlib

import numpy as np
import pytest

from tokenpulse.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string, id string"


def compressed_plainly(rows):
    rows = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.floor(1024 * np.array([r[1] for r in rows])).astype(np.int64)
    codes, books, errors = [], [], 0
    for own in np.split(points, 4, axis=1):
        book = own[:256].copy()
        for step in range(5):
            apart = np.stack([((own - entry) ** 2).sum(axis=1) for entry in book], axis=1)
            nearest = apart.argmin(axis=1)
            for k in set(nearest) if step < 4 else ():
                book[k] = own[nearest == k].sum(axis=0) // (nearest == k).sum()
        codes.append(nearest)
        books.append(book)
        errors = errors + apart.min(axis=1)
    by_label = {}
    for row, error in zip(rows, errors.tolist()):
        by_label[row[2]] = by_label.get(row[2], 0) + error
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    return {row[0]: ("".join(f"{c[i]:02x}" for c in codes), int(errors[i]), by_label[row[2]], digest) for i, row in enumerate(rows)}


@pytest.mark.parametrize("count,dims,spread", [(700, 8, 0.3), (300, 24, 0.002), (40, 4, 50.0), (1, 4, 1.0)])
def test_codes_equal_plain_search(spark, count, dims, spread):
    rng = np.random.default_rng(count)
    vectors = rng.normal(0, spread, (count, dims)).tolist()
    vectors[count // 2] = vectors[0]  # ties and repeated vectors
    rows = [(2 * i + 3, v, None if i % 7 == 0 else i % 3, "c", "i") for i, v in enumerate(vectors)]
    odd = [(0, None, 1), (1, [float("nan")] * dims, 1), (2, [float("inf")] * dims, None), (4, [None] * dims, 1), (6, [], 2)]
    docs = spark.createDataFrame(rows + [(*r, "c", "i") for r in odd], SCHEMA)
    got = vector_codes.compress_vectors(docs).collect()
    assert len(got) == count and {r[0]: tuple(r)[1:] for r in got} == compressed_plainly(rows)


def test_no_usable_vectors_and_huge_ones(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert vector_codes.compress_vectors(frame([])).count() == 0
    assert vector_codes.compress_vectors(frame([(1, None, None), (2, [1.0, 2.0], 3)])).count() == 0
    got = vector_codes.compress_vectors(frame([(1, [1e300, 0.0, 0.0, 0.0], None), (2, [-1e300, 0.0, 0.0, 0.0], None), (3, [1.0] * 8, 1)])).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == {1: ("00000000", 0), 2: ("01000000", 0)}
