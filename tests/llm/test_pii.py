"""Personal data against plain patterns, and identifiers found by context. All identifiers are made up for the test."""

from __future__ import annotations

import random
import re

from grantline.llm.pii import find_personal_data, fixed_forms, luhn, mask_personal_data

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    for kind, form in FORMS.items():
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                yield kind, *m.span()


def test_fixed_forms_equal_plain_patterns():
    rng = random.Random(2)
    parts = [*"0123456789.@-+ ()a٣é\n", "a@b.c", "1.2.3.4", "4111111111111111", "+1 555 010 9999"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert fixed_forms(text) == list(plain(text)), text
    assert fixed_forms("a" * 200_000 + "1" * 200_000) == []
    assert fixed_forms(f"1.{'0' * 5000}.2.3 1.{'0' * 5000}256.2.3") == [("ip", 0, 5006)]
    assert fixed_forms("+1" + "." * 1000 + "555010999") == [("phone", 0, 1011)]


def test_contexts_reveal_other_forms(documents, store):
    known = [f"please call me at +1 555 010 {k:04d} today" for k in range(40)]
    docs = documents([*known, "please call me at 555-019-77 today", "version 1234567 is out", None, "", known[0]])
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(docs, store).collect()}
    assert found[40] == ["phone"] and found[41] == found[42] == found[43] == []
    masked = {r.doc_id: r for r in mask_personal_data(docs, store).collect()}
    assert len(masked) == 45 and masked[40].text == "please call me at [PHONE] today"
    assert masked[41].text == "version 1234567 is out" and masked[42].text is None
    assert find_personal_data(documents([]), store).count() == 0


def test_contexts_reveal_values_of_several_words(documents, store):
    known = [f"please call me at +1 555 010 {k:04d} today" for k in range(40)] + [f"or write to user{k}@example.com today" for k in range(40)]
    others = ["407 555 7710", "(407) 555-7710", "(4075557710)", "jane at example dot com", "jane (at) example.com"]
    docs = documents([*known, *(f"please call me at {x} now" for x in others[:3]), *(f"or write to {x} now" for x in others[3:]), "call me at noon"])
    masked = [r.text for r in mask_personal_data(docs, store).orderBy("doc_id").collect()][80:]
    assert masked == ["please call me at [PHONE] now"] * 2 + ["please call me at ([PHONE]) now"] + ["or write to [EMAIL] now"] * 2 + ["call me at noon"]


def test_values_found_in_one_context_reveal_another(documents, store):
    seeds = [f"please call me at +1 555 010 {k:04d} today" for k in range(40)]
    both = [f"call me at 555-{k:03d}-77 now or reach the office under 555-{k:03d}-77 soon" for k in range(20)]
    docs = documents([*seeds, *both, "reach the office under 444-123-99 soon", "bus line under 77-12345 is late"])
    masked = [r.text for r in mask_personal_data(docs, store).orderBy("doc_id").collect()][40:]
    assert masked == ["call me at [PHONE] now or reach the office under [PHONE] soon"] * 20 + [
        "reach the office under [PHONE] soon", "bus line under 77-12345 is late"]


def test_many_identifiers_in_one_text(documents, store):
    text = " ".join(f"user{k}@example.com" for k in range(100_000))
    rows = find_personal_data(documents([text]), store).collect()
    assert len(rows[0].base) == 100_000


def test_masking_keeps_columns_of_any_name(documents, store):
    docs = documents(["write to a@b.org", None, "plain"]).selectExpr("*", "1 personal_data", "'s' spans", "2 document", "doc_id found")
    docs = docs.unionByName(docs.where("doc_id = 0"))
    masked = mask_personal_data(docs, store)
    assert masked.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.personal_data, r.spans, r.document, r.found) for r in masked.collect()) == [
        (0, "write to [EMAIL]", 1, "s", 2, 0), (0, "write to [EMAIL]", 1, "s", 2, 0), (1, None, 1, "s", 2, 1), (2, "plain", 1, "s", 2, 2)]
