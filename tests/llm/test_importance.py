"""Importance resampling against a plain count of every feature."""

import hashlib
import math
import re
import zlib
from collections import Counter

from chartlake.llm.importance import BUCKETS, bucket_counts, resampled

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
SCHEMA = "doc_id long, text string, score string, rank string"
#: Made up for the test: nulls, line breaks between and around words, long words, beyond ASCII.
TEXTS = [None, "", "\n\n", "one", "two\n\nlines", "A b\nc\n\nD e f\n", "ÀÉ é\x00x 😀 9lives_x-ray\r\nK", "z" * 300,
         "y" * 48 + " " + "Y" * 49 + "\n" + "w" * 47, "same line\n" * 40, "same line\nsame line\nother"]
TEXTS += [" ".join(f"w{i * j % 31}" for j in range(i + 15)) for i in range(30)] + ["repeated " * 25] * 3


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def plain_features(text):
    words = WORDS(lowered(text))
    return [zlib.crc32(f.encode()) % BUCKETS for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def test_equals_a_plain_count(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    target = spark.createDataFrame([("w1 w2 repeated\nrepeated",), (None,), ("w3 w6 w9",)], "text string")
    s = Counter(f for t in TEXTS for f in plain_features(t))
    t = Counter(f for r in target.collect() for f in plain_features(r.text))
    assert {b: n for b, n in enumerate(bucket_counts(docs)) if n} == dict(s)
    s_all, t_all = sum(s.values()) + BUCKETS, sum(t.values()) + BUCKETS
    want = {}
    for i, text in enumerate(TEXTS):
        found = plain_features(text)
        gains = [math.floor(1000 * math.log((t[f] + 1) * s_all / ((s[f] + 1) * t_all))) for f in found]
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i, text in enumerate(TEXTS) if len(WORDS(text or "")) >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(fit[:len(fit) * 25 // 100], 1):
        want[i][3] = rank
    got = {r.doc_id: list(r)[1:] for r in resampled(docs, target, percent=25, seed=7).collect()}
    assert got == want and len(fit) >= 8


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, None, None, None), (1, "a", None, None)], SCHEMA)
    none = docs.limit(0)
    assert resampled(none, docs, 25, 7).count() == 0
    assert {r.rank for r in resampled(docs, none, 25, 7).collect()} == {None}
