"""Registry keys: NULL-aware NOT IN and fresh ids, against brute force."""

from hypothesis import given, settings
from hypothesis import strategies as st

from geodissolve.operators import relational as R

KEY = {"park_name": "park_name", "manager_id": "manager_id", "access_typ": "access_typ"}
names = st.sampled_from(["A", "B", "a", "A ", None])
mgrs = st.sampled_from([1, 2, None])
access = st.sampled_from(["Open Access", "Closed Access", None])
keys = st.lists(st.tuples(names, mgrs, access), max_size=8)


def not_in(k, registry):
    """SQL row-valued NOT IN: true only when every row definitely differs."""
    if any(v is None for v in k):
        return False
    for r in registry:
        if not any(a is not None and b is not None and a != b for a, b in zip(k, r)):
            return False
    return True


@settings(max_examples=25, deadline=None)
@given(keys, keys)
def test_unregistered_keys_match_not_in(spark, ks, regs):
    kdf = spark.createDataFrame(ks, "park_name string, manager_id int, access_typ string")
    reg = spark.createDataFrame(
        [(i + 1, *r, None) for i, r in enumerate(regs)],
        "suid_nma bigint, park_name string, manager_id int, access_typ string, su_status string",
    )
    got = {tuple(r) for r in R.unregistered_keys(kdf, reg, KEY).collect()}
    want = {k for k in ks if not_in(k, regs)}
    assert got == want


@settings(max_examples=10, deadline=None)
@given(keys, keys)
def test_new_ids_are_fresh_and_stable(spark, ks, regs):
    kdf = spark.createDataFrame(ks, "park_name string, manager_id int, access_typ string")
    reg = spark.createDataFrame(
        [(10 * (i + 1), *r, "active") for i, r in enumerate(regs)],
        "suid_nma bigint, park_name string, manager_id int, access_typ string, su_status string",
    )
    after = R.register_new_keys(kdf, reg, KEY)
    rows = after.collect()
    old = reg.collect()
    top = max([r["suid_nma"] for r in old], default=0)
    new = [r for r in rows if r["suid_nma"] > top]
    assert sorted(map(tuple, old)) == sorted(tuple(r) for r in rows if r["suid_nma"] <= top)
    assert len({r["suid_nma"] for r in rows}) == len(rows)
    assert all(r["su_status"] is None for r in new)
    assert len(new) == len({k for k in ks if not_in(k, regs)})
    again = R.register_new_keys(kdf, after, KEY)
    assert again.count() == len(rows)
