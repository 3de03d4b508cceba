"""Plain versions of the corpus operators, for comparison on small inputs."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def digits(s):
    return re.sub("[^0-9]", "", s)


SECRETS = [
    ("assign", ASSIGN, lambda m: len(m[2]) >= 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]
PRIVATE = [
    ("email", re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
    ("ip", re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    ("card", re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    ("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 10 <= len(digits(m[0])) <= 15),
]


def spans(kinds, text):
    """Counts per kind, and the spans as text."""
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, keep) in enumerate(kinds)
             for m in pattern.finditer(text or "") if keep(m)]
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
    return [sum(k == kind for *_, k in found) for kind, *_ in kinds], listed, hashlib.sha256(listed.encode()).hexdigest()


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(nodes, links):
    """The smallest node that links reach, for each node."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    label = {}
    for n in sorted(nodes):
        todo = [n] if n not in label else []
        while todo:
            x = todo.pop()
            if x not in label:
                label[x] = n
                todo += near[x]
    return label


def usable(v):
    return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v)


def nearest(rows, k):
    """(query, rank, other, distance) for every hundredth id."""
    rows = [(i, np.array(v, float)) for i, v in rows if usable(v)]
    out = []
    for q, v in rows:
        if q % 100 == 0:
            others = sorted((float(np.sqrt(((w - v)**2).sum())), i) for i, w in rows if i != q)
            out += [(q, r, i, d) for r, (d, i) in enumerate(others[:k], 1)]
    return out
