"""Personal data: patterns against plain regular expressions, the tagger on held-out and unusual forms.

All addresses and numbers are made up for the tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from unirec.llm import char_tagger, personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def check(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(n) <= 255 for n in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_patterns_equal_plain_expressions():
    draw = random.Random(13)
    pieces = ["a.b", "@", "x-1", ".", "12", "255", "256", " ", "-", "+", "(", ")", "4", "00", "é", "\n", "%"]
    for _ in range(3000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randrange(60)))
        want = {(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if check(k, m.group())}
        assert set(pd.pattern_spans(text)[0]) == want
    card = "4" * 15
    assert ("card", 2, 18) in pd.pattern_spans("x " + next(card + str(d) for d in range(10) if check("card", card + str(d))))[0]


def test_gradients_of_the_tagger():
    draw = np.random.default_rng(14)
    tagger = char_tagger.Tagger(1)
    tagger.weights = [w.astype(float) for w in tagger.weights]
    inputs, gold = draw.integers(40, 60, (7, 3)), np.array([[0, 1, 0], [1, 2, 0], [2, 2, 1], [0, 0, 2], [0, 1, 0], [1, 0, 0], [2, 0, 1]])
    _, gradients = tagger.loss_and_gradients(inputs, gold)
    for w, g in zip(tagger.weights, gradients):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[at] += 1e-4
        up = tagger.loss_and_gradients(inputs, gold)[0]
        w[at] -= 2e-4
        down = tagger.loss_and_gradients(inputs, gold)[0]
        w[at] += 1e-4
        assert abs((up - down) / 2e-4 - g[at]) < 1e-2 * abs(g[at]) + 1e-3


def made_up(draw, kind):
    if kind == "email":
        return f"{draw.choice(['ann', 'bo.li', 'kim'])}{draw.randrange(99)}@{draw.choice(['mail', 'post', 'web'])}.example.com"
    if kind == "ip":
        return ".".join(str(draw.randrange(1, 255)) for _ in range(4))
    if kind == "phone":
        return f"+1 ({draw.randrange(100, 999)}) 555-{draw.randrange(1000, 9999)}"
    head = str(draw.randrange(10**14, 10**15))
    return next(head + str(d) for d in range(10) if pd.luhn(head + str(d)))


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(15)

    def words(n):
        return " ".join("".join(draw.choice("etaoinshrdlu") for _ in range(draw.randrange(2, 9))) for _ in range(n))

    def build(count, form):
        rows = []
        for i in range(count):
            kind = pd.KINDS[i % 4]
            span = form(kind, made_up(draw, kind))
            head = words(draw.randrange(3, 30)) + " "
            rows.append((f"{head}{span} {words(12)} {draw.randrange(1900, 2030)} {words(8)}", (kind, len(head), len(head) + len(span))))
        return rows

    return build, draw


def test_tagger_finds_unusual_forms_on_held_out_texts(spark, corpus, odd_documents):
    build, draw = corpus
    usual = build(600, lambda kind, span: span)
    unusual = build(200, lambda kind, span: pd.unusual_form(kind, span, draw))
    plain = [("no data in the year 1987 or on page 12 of 340", None)] * 40
    tagger = pd.fit_tagger([row for text, _ in usual for row in pd.examples(text, len(text))])
    found = pd.tagged_spans([t for t, _ in unusual + plain], tagger)
    added = [pd.all_spans(t, more)[1] for (t, _), more in zip(unusual + plain, found)]
    hits = Counter(want[0] for spans, (_, want) in zip(added, unusual) if any(k == want[0] and a < want[2] and want[1] < b for k, a, b in spans))
    assert all(hits[kind] > 40 for kind in pd.KINDS), hits  # of 50 each
    assert not any(added[len(unusual) :])
    spelt = [(f"please write to {name} (at) {host} (dot) org if you have questions", len(name) + len(host) + 16) for name in ("ann", "maria.lopez", "kim") for host in ("web", "company", "post")]
    found = pd.tagged_spans([t for t, _ in spelt], tagger)
    exact = sum(("email", 16, 16 + size) in pd.all_spans(t, more)[1] for (t, size), more in zip(spelt, found))
    assert exact >= 7, exact  # of 9


def test_every_window_that_can_hold_a_span_is_read():
    plain = "nobody is at home and the dot is at the end. " * 10
    assert len(pd.window_starts(plain)) == 0
    for span in ("ann (at) web (dot) org", "ann[at]web.org", "ann at web dot org", "ann@web", "4"):
        text = plain + span + " " + plain
        at = len(plain) + len(span) // 3
        assert {at // 48 * 48, at // 48 * 48 - 48} <= set(pd.window_starts(text))
    cut = "mail ann (at) web (dot) example (dot) org today"
    assert pd.all_spans(cut, [("email", 6, 24)])[1] == [("email", 5, 41)]


def test_spans_of_documents(spark, corpus, documents, odd_documents):
    usual = corpus[0](200, lambda kind, span: span)
    long = "7" * 300_000 + " " + "a" * 300_000 + " " + usual[0][0]
    rows = [(i, t, "en", "a") for i, (t, _) in enumerate(usual)] + [(900, long, "en", "a"), (901, None, "en", "a"), (902, "", "en", "a")]
    got = {r.doc_id: r for r in pd.find_personal_data(documents(rows)).collect()}
    for i, (_, (kind, a, b)) in enumerate(usual):
        assert f"{kind}:{a}:{b}" in got[i].spans.split(",") and got[i][f"n_{kind}"] == 1
    assert got[900].n_email == 1 and got[901].spans == got[902].spans == ""
    assert pd.find_personal_data(odd_documents).count() == odd_documents.count()
    assert pd.find_personal_data(odd_documents.limit(0)).count() == 0
