"""Spans found from anchors against plain searches of the whole text."""

from __future__ import annotations

import re

from ordermill.llm import personal_data


def searched(text):
    """The four basic kinds, found by searching with one pattern each."""
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def basic(spans):
    return [s for s in spans if s[0] in ("email", "ip", "card", "phone")]


def test_matches_search_on_random_text(rng):
    pieces = ["0", "1", "25", "300", ".", ".", "@", "@", "-", " ", "+", "(", ")", "a", "b.c", "é", "\n", "_", "://", "token",
              "4111 1111 1111 1111", "+44 20 7946 0958", "10.0.0.1", "x@y.zz", "٣"]
    for _ in range(20000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert basic(personal_data.find_spans(text)) == searched(text), text


def test_added_kinds():
    # Made-up account number, link and key.
    text = "IBAN: DE44500105175407324931, see https://ann@host.example/x and api_key=ab12cd34ef"
    kinds = {text[a:b]: kind for kind, a, b in personal_data.find_spans(text)}
    assert kinds["DE44500105175407324931"] == "account"
    assert kinds["https://ann@host.example/x"] == "address"
    assert kinds["ab12cd34ef"] == "account"
    assert personal_data.find_spans("an account of the long journey") == []


def test_common_spellings_of_identifiers():
    # All identifiers are made up for the test or taken from public format examples.
    for before, identifier, after in [
        ("IBAN: ", "DE89 3704 0044 0532 0130 00", " or cash"),
        ("pay to ", "GB82 WEST 1234 5698 7654 32", ", thanks"),
        ("iban ", "fr1420041010050500013m02606", ""),
        ("IBAN ", "NO93 8601 1117 947", " 5 days"),
        ("Account No: ", "12345678", ""),
        ("Account Number: ", "12345678", "."),
        ("account ", "12345678", " 30 days later"),
        ("ACCOUNT NUMBER ", "1234 5678 90", " is closed"),
        ("Passport No. ", "12345678", ""),
        ("account_id: ", "ab-1234567", ""),
        ("SSN ", "123 45 6789", ""),
    ]:
        text = before + identifier + after
        assert personal_data.redact(text, personal_data.find_spans(text)) == f"{before}<account>{after}"


def test_ordinary_words_and_dates_after_a_cue_stay():
    # Made-up sentences; the keys in the second list are made up too.
    for text in ("account 2019-02-04", "account: 2019-02-04", "account 2018-2019 season", "secret ingredient99",
                 "token 04-02-2019", "the token economy2020 conference", "account 2018 2019 and later"):
        assert personal_data.find_spans(text) == [], text
    for text in ("token ab12cd34ef", "secret: ingredient99", "account 99887766"):
        assert [s[0] for s in personal_data.find_spans(text)] == ["account"], text


def test_ibans_are_checked():
    # Made up: wrong check digits, a missing character, and one too many.
    for text in ("DE88 3704 0044 0532 0130 00", "DE89 3704 0044 0532 0130 0", "DE89 3704 0044 0532 0130 000"):
        assert personal_data.find_spans(text) == [], text


def test_redaction_keeps_the_rest(spark):
    rows = [(1, "mail ann@host.example now"), (2, None), (3, ""), (4, "nothing here")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: r[1] for r in df.select("doc_id", personal_data.redacted("text")).collect()}
    assert got == {1: "mail <email> now", 2: None, 3: "", 4: "nothing here"}


def test_odd_and_empty_tables(odd_documents, empty_documents):
    found = personal_data.find_personal_data(odd_documents)
    assert found.columns == [*odd_documents.columns, "personal_spans"]
    for row in found.collect():
        assert basic([tuple(s) for s in row["personal_spans"]]) == searched(row["text"] or "")
    assert personal_data.find_personal_data(empty_documents).count() == 0
