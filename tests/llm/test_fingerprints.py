"""Fingerprint groups against a plain statement over all pairs."""

import numpy as np
import xxhash

from vigil.llm.fingerprints import fingerprint, group_by_fingerprint, near_groups


def plain_fingerprint(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups_of(prints, radius):
    """Least id reachable, by comparing all pairs."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, x in prints.items():
            for j, y in prints.items():
                if (x ^ y).bit_count() <= radius and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    words = [f"Wörd{i}" for i in range(60)]
    texts = [" ".join(rng.choice(words, rng.integers(1, 90))) for _ in range(60)]
    for text in texts[:30]:
        parts = text.split()
        parts[len(parts) // 2] = "changed"
        texts += [" ".join(parts), text.upper() + " x", text + " \t\n"]
    texts += [None, "", " \x0b", "one", "ONE", "a b c", "word " * 3000]
    rows = [(i * 7 - 100, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[:9] + [(None, "a", "x")], "doc_id long, text string, first string")
    got = {r["doc_id"]: (int(r["fingerprint"], 16), len(r["fingerprint"]), r["component_id"])
           for r in group_by_fingerprint(table, 4, 4).collect()}
    prints = {i: plain_fingerprint(t, 4) for i, t, _ in rows}
    least = groups_of(prints, 4)
    assert got == {i: (prints[i], 16, least[i]) for i in prints}
    assert group_by_fingerprint(table.limit(0)).count() == 0


def test_tiles_find_every_near_pair():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**64, 700, dtype=np.uint64)
    b = a.copy()
    for k in range(6):
        b[k::6] ^= np.uint64(sum(1 << int(x) for x in rng.choice(64, k, replace=False)))
    label = near_groups(a, b, 4)
    same = label[:700] == label[700:]
    assert same.tolist() == [i % 6 <= 4 for i in range(700)]
    # A large group whose members are all near each other stays one group.
    dense = np.array([1 << i | 1 << j for i in range(40) for j in range(i)], np.uint64)
    assert len(set(near_groups(dense, dense, 4).tolist())) == 1


def test_long_text_is_counted_in_parts():
    text = " ".join(f"w{i % 977}" for i in range(70_000))
    assert fingerprint(text.encode(), 4) == plain_fingerprint(text, 4)
