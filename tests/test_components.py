"""Identity clusters equal a plain union-find over the same links."""

import os

from patitas import jobs
from patitas.operators.components import connected_components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_chain_and_star(spark):
    # A long chain needs several rounds; a star and a lone vertex too.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    star = [("s00", f"s{i:02d}") for i in range(1, 30)]
    nodes = sorted({x for e in chain + star for x in e} | {"lone"})
    v = spark.createDataFrame([(n,) for n in nodes], "id string")
    e = spark.createDataFrame(chain + star, "u string, v string")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert got == _union_find(nodes, chain + star)


def test_person_clusters(spark, data_root):
    folder = os.path.join(data_root, "odd")
    users = [r.asDict() for r in jobs.stage_users(spark, folder).select("user_id", "email", "telefono").collect()]
    nodes = sorted({u["user_id"] for u in users})
    edges = []
    for col in ("email", "telefono"):
        holders: dict = {}
        for u in users:
            if u[col] is not None:
                holders.setdefault(u[col], set()).add(u["user_id"])
        for ids in holders.values():
            ids = sorted(ids)
            edges += [(ids[0], x) for x in ids[1:]]
    want = _union_find(nodes, edges)
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in jobs.person_identity_clusters(spark, folder).collect()}
    sizes = {}
    for n, root in want.items():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {n: (root, sizes[root]) for n, root in want.items()}
