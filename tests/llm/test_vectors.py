"""Near-duplicate vectors against all pairs, with vectors that must link with nothing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from strata.llm.vectors import _compare, similar_vectors


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 20))
    vectors = [(centres[rng.integers(12)] + rng.normal(scale=0.12, size=20)).tolist() for _ in range(300)]
    vectors += [vectors[0]] * 40 + [[3 * x for x in vectors[1]]]
    labels = [int(rng.integers(2)) for _ in vectors]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20, [float("inf")] * 20]
    rows = [(i, v, g) for i, (v, g) in enumerate(zip(vectors, labels))]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    name = np.arange(len(vectors))
    while True:
        least = np.array([min(name[i], *name[linked[i]]) if linked[i].any() else name[i] for i in range(len(name))])
        if (least == name).all():
            break
        name = least
    schema = "vec_id long, embedding array<double>, label int"
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
           for r in similar_vectors(spark.createDataFrame(rows, schema)).collect()}
    want = {i: (int(linked[i].sum()), int(name[i]), bool(name[i] == i)) for i in range(len(name))}
    assert linked.sum() > 500
    assert got == want | {i: (0, i, True) for i, _, _ in rows[len(vectors):]}
    assert similar_vectors(spark.createDataFrame(rows[-3:-1], schema)).count() == 2
    assert similar_vectors(spark.createDataFrame([], schema)).count() == 0


def test_a_block_read_in_two_orders_links_no_vector_with_itself():
    rows = [{"number": i, "copies": 1, "group": 7, "vector": v} for i, v in enumerate([[1.0, 0.0], [0.0, 1.0], [0.0, 2.0]])]
    tile = pa.RecordBatch.from_pylist([{"a": 0, "b": 0, "va": rows, "vb": rows[::-1]}])
    found = [r for batch in _compare(2, np.eye(2), 0.98)(iter([tile])) for r in batch.to_pylist()]
    assert found == [{"number": 1, "links": 1, "root": 1}, {"number": 2, "links": 1, "root": 1}]
