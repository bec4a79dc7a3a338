"""Licence names against a plain scan, licence notices, and how well fingerprints cover texts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from amity.llm.license_scan import PHRASES, TEMPLATES, scan_licenses
from amity.llm.spot_signatures import COMMON_WORDS, fingerprint, likeness


def test_licence_names_equal_a_plain_scan(spark):
    pick = random.Random(3)
    parts = ["MIT", "license", "Apache", "General", "public", "gpl", "é", "2"]
    texts = ["".join(pick.choice(parts) + pick.choice([" ", "-", "\n", ", "]) for _ in range(pick.randrange(60))) for _ in range(300)]
    texts += [None, "", "...", "mit license" * 2, "İmit license"]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        want = [
            (at, label)
            for phrase, label in PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        assert (row.n_words, sorted((p.first_word, p.label) for p in row.places)) == (len(words), sorted(want))


def test_every_notice_is_found_by_its_own_label(spark):
    notices = list(TEMPLATES)
    texts = [f"Some words before. {notice.capitalize()}; some after" for notice in notices]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: {s.label for s in r.spans} for r in found} == {i: {TEMPLATES[n]} for i, n in enumerate(notices)}


def test_fingerprints_cover_texts_without_common_words(spark):
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefghijklmnop", k=7)) for _ in range(500)]
    assert not set(words) & set(COMMON_WORDS)
    rows = []
    for i in range(200):
        text = pick.choices(words, k=21 + i)
        rows.append((" ".join(text), " ".join(text[:2] + pick.choices(words, k=19 + i)), " ".join(text[: 15 + i] + ["new"] * 6)))
    texts = spark.createDataFrame(rows, "text string, other string, edited string")
    prints = texts.select(*[fingerprint(F.col(name)).alias(name) for name in texts.columns])
    near = [likeness(F.col("text"), F.col(name)).alias(name) for name in ("other", "edited")]
    found = prints.select(F.size(F.split("text", " ")).alias("n"), *near).collect()
    assert min(row.n for row in found) > 1
    assert max(row.other for row in found) < 0.5 and sum(row.edited for row in found) > 0.7 * len(found)
