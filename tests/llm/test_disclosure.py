"""Personal data against plain patterns, and terms that give it away."""

import random
import re

from trendstar.llm import disclosure

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, hit):
    digits = [int(c) for c in hit if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in hit.split("."))
    if kind == "card":
        twice = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(twice)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _plain(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if _valid(k, m[0])]


def test_spans_match_plain_patterns(spark):
    rng = random.Random(7)
    # Numbers and addresses made up for this test.
    parts = ["a.b@c.de", "x@y.z_w@v.uk", "1.2.3.4", "256.1.1.1", "001.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (212) 555-0100", "+44 20", "é😀", " ", "-", ".", "@", "+", "7", "word"]
    texts = [None, "", "a" * 5_000, "1" * 5_000, "1 " * 5_000, "+1" + "(" * 5_000, "a@b.c " * 300]
    texts += ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = disclosure.private_spans(frame).collect()
    got = {r.row.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != "term"] for r in rows}
    assert got == {i: _plain(t) for i, t in enumerate(texts)}


def test_terms_that_reveal_an_entity(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("bcdfgaeiou", k=6))
    mail = "someone@example.com"  # made up
    rows = [(i, " ".join(word() for _ in range(30)), 0) for i in range(300)]
    rows += [(300 + i, f"{word()} {word()} the Quartermaster {mail} {word()} {word()}", 0) for i in range(8)]
    copy = "copied passage about nothing near other@example.com and more"  # made up
    rows += [(400 + i, copy, 0) for i in range(20)] + [(500, "the end", 0), (501, None, 0)]
    rows += [(510 + i, "the " + word(), 0) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    clean = {r.doc_id: r for r in disclosure.sanitise_documents(frame).collect()}
    assert re.fullmatch(r"\w+ \w+ the \[TERM\] \[EMAIL\] \w+ \w+", clean[303].text)
    assert clean[400].text == "copied passage about nothing near [EMAIL] and more"
    assert clean[400].n_chars == len(clean[400].text)
    assert clean[500].text == "the end" and clean[501].text is None and len(clean) == len(rows)


def _cleaned(spark, texts):
    """Clean texts, among others that name nobody."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("bcdfgaeiou", k=6))
    texts = [t.replace("...", " ".join(word() for _ in range(40))) for t in texts]
    rows = list(enumerate(texts + [" ".join(word() for _ in range(30)) for _ in range(400)]))
    clean = disclosure.sanitise_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    return [r.text for r in sorted(clean, key=lambda r: r.doc_id)]


def test_copies_do_not_end_protection(spark):
    # People and addresses are made up.
    copy = "copied words with Quartermaster someone@example.com again"
    clean = _cleaned(spark, ["... Quartermaster someone@example.com ..."] * 8 + [copy] * 41)
    assert not any("Quartermaster" in t for t in clean)
    assert clean[8] == "copied words with [TERM] [EMAIL] again"


def test_terms_far_from_the_entity_and_short_ones(spark):
    # People and addresses are made up.
    clean = _cleaned(spark, ["Quartermaster 李明 ... someone@example.com"] * 8)
    assert all(re.fullmatch(r"\[TERM\] \[TERM\] [a-z ]+ \[EMAIL\]", t) for t in clean[:8])


def test_entities_in_one_document(spark):
    # People and addresses are made up.
    texts = [f"... Quarterdeck ... clerk{i}@ship.example" for i in range(5)] + ["Zebulon wrote ... zebulon.x@example.org"]
    clean = _cleaned(spark, texts)
    assert not any("Quarterdeck" in t for t in clean)
    assert re.fullmatch(r"\[TERM\] wrote [a-z ]+ \[EMAIL\]", clean[5])


def test_no_documents_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert disclosure.private_spans(spark.createDataFrame([], schema)).count() == 0
    assert disclosure.private_spans(spark.createDataFrame([(1, "a@b.cd")] * 3, schema)).count() == 3
