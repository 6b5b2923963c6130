"""Secrets against plain searches and hand-written answers. All secrets are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string

from unifeed.llm.secrets import random_strings, scan_secrets

ROWS = "doc_id long, text string, spans string, kind int"


def plain_finds(text: str) -> list[tuple[int, int, int]]:
    """The three base kinds, searched as they are defined."""
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|"""
                        r"""[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
                        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m.group(2)) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 24]
    return sorted(found)


def test_plain_kinds(spark):
    draw = random.Random(2)
    pieces = ["token", "=", '"', "'", " ", ":", "Secret", "API_KEY", "apikey", "PassWord", "passwd", "abc12",
              "AKIA", "ABCDEFGH12345678", "deadbeef" * 3, "0123456789ab", "é", "ſecret", "\n", ".", "-"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(60))) for _ in range(400)]
    texts += [None, "", "secret=token: abcdefgh", "x" * 300_000, "token=" + "ab" * 200_000]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(0, texts[0], "x", 1)], ROWS)
    got = scan_secrets(df).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        want = plain_finds(texts[r.doc_id] or "")
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{start}:{end}" for start, k, end in want)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple([k for _, k, _ in want].count(k) for k in range(3))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [s for s in r.spans.split(",") if not s.startswith("entropy")] == listed.split(",") or not want
    assert scan_secrets(df.limit(0)).count() == 0


def test_random_strings_by_entropy():
    """Most random keys are found; names, paths, links, checksums and stand-ins are not."""
    draw = random.Random(4)
    keys = ["".join(draw.choice(chars) for _ in range(32)) for _ in range(300) for chars in (
        string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits, "0123456789ABCDEF")]
    found = [random_strings(f"use {k}, then") == [(4, 36)] for k in keys]
    assert sum(found) > 0.97 * len(keys)
    words = "service request handler account version release article summer recipe guide report photo".split()
    names = ["".join(w.title() for w in draw.choices(words, k=5)) + "2021" for _ in range(300)]
    names += ["/".join(draw.choices(words, k=5)) + "/2021/05" for _ in range(300)]
    assert sum(bool(random_strings(n)) for n in names) < 0.02 * len(names)
    key = "q7Zr0PfK2mVx9LtB4nWc8Hds"
    assert random_strings(key) == [(0, 24)]
    for harmless in (f"https://host.example/a/{key}", f"sha256-{key}", f"{key}EXAMPLE", f"data:image/png;base64,{key}",
                     "12345678901234567890123", "123e4567-e89b-12d3-a456-426614174000", "a" * 40):
        assert not random_strings(harmless), harmless


def test_each_secret_listed_once(spark):
    text = 'password = "q7Zr0PfK2mVx9LtB4nWc8Hds" or q7Zr0PfK2mVx9LtB4nWc8Hds'
    row = scan_secrets(spark.createDataFrame([(None, text, "x", 1)], ROWS)).first()
    assert (row.doc_id, row.spans) == (None, "assign:0:36,entropy:41:65")
