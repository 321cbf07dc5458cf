"""Personal data spans against plain regular expressions."""

import hashlib
import re

from shelfspark.llm.personal_data import find_spans, luhn, mask, mask_personal_data, mod97, personal_data

# All made up for the tests.
TEXTS = [
    "write to a.b+c@mail.example.com or x@y, then @z.w and p@q.r@s.t.",
    "hosts 10.0.0.1 1.2.3.4.5.6.7.8 300.1.1.1 007.008.009.010 1.2.3",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112 5555555555554444 0000 1",
    "call +1 (017) 555-7713 or +44 20 7946 0958. not +1 2 or +1234567890123456",
    "é+49 30 1234567\nü 378282246310005é",
    "", None, "no data", "9" * 50_000, "a" * 50_000 + "@b.c", "@" * 1000,
    "IBAN GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33",
    "SSN 078-05-1120", "part 078-05-1120",
]


def checksum(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += sum(map(int, str(int(d) * (1 + i % 2))))
    return total % 10 == 0


def by_hand(text):
    text, found = text or "", []
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    for m in re.finditer(r"[A-Za-z0-9._%+-]{1,60000}@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text) if "@" in text else ():
        found.append((m.start(), 0, "email", m.end()))
    if len(text) < 10_000:
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            if all(int(p) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 12 <= len(digits(m)) <= 19 and checksum(digits(m)):
            found.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(digits(m)) <= 15:
            found.append((m.start(), 3, "phone", m.end()))
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82 WEST 1234 5698 7654 32") and not mod97("GB82 WEST 1234 5698 7654 33")


def test_base_kinds_by_hand(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, spans string")
    rows = personal_data(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        base = by_hand(TEXTS[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), TEXTS[r.doc_id]
        assert r.n_email == sum(b.startswith("email") for b in base)
        assert set(base) <= set(r.spans.split(",")) | {""}
    assert personal_data(docs.limit(0)).count() == 0


def test_context_decides_where_no_checksum_can():
    assert [s.kind for s in find_spans("SSN 078-05-1120")] == ["national_id"]
    assert find_spans("part 078-05-1120") == []
    assert [s.kind for s in find_spans(TEXTS[11]) if s.kind == "iban"] == ["iban"]
    near, far = find_spans("visa 5555555555554444")[0], find_spans("5555555555554444")[0]
    assert near.score > far.score


def test_account_numbers_before_other_words():
    # Example numbers of no real account.
    for account in ("ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "BE68539007547034", "AT61 1904 3002 3457 3201", "NO93 8601 1117 947"):
        for after in ("", " BIC", " BIC ABCD", " 2024 PAID IN FULL", f" {account}", " 12"):
            found = [text[s.start : s.end] for text in [f"REF NR12 2024 {account}{after} x"] for s in find_spans(text) if s.kind == "iban"]
            assert found == [account] * (2 if account in after else 1), (account, after)


def test_masking(spark):
    assert mask("to a@b.cd, 10.0.0.1!") == "to [EMAIL], [IP]!"
    docs = spark.createDataFrame([(t, 1) for t in TEXTS], "text string, masked int")
    clean = [r.text for r in mask_personal_data(docs).collect()]
    assert [find_spans(t) for t in clean] == [[]] * len(TEXTS)
    assert clean[5:8] == ["", None, "no data"]
