"""All addresses and numbers are made up for the tests."""

import random
import re

from costlake.llm.personal_data import KINDS, estimate_truth, find_personal_data
from tests.llm.rows import documents


def spans(row, which):
    return {(s.kind, s.value) for s in row[which]}


def test_certain_spans_with_their_places(spark):
    texts = ["Ünit: ann.b@mail.example.org, 10.0.0.255 and 10.0.0.256; card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +1 (212) 555-0100.", None, "", "a@b c@d.e" * 2, "7" * 5000]
    rows = {r.row.doc_id: r for r in find_personal_data(documents(spark, texts)).collect()}
    assert spans(rows[0], "certain") == {("email", "ann.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")}
    assert all(rows[0].row.text[s.start:s.end] == s.value for s in rows[0].certain)
    assert rows[1].certain == rows[2].certain == rows[4].certain == []
    assert [s.value for s in rows[3].certain] == ["c@d.ea", "c@d.e"]
    assert {s.kind for r in rows.values() for s in r.certain} <= set(KINDS) and rows[0].row.size == "own"
    assert find_personal_data(documents(spark, texts).limit(0)).count() == 0


def test_votes_accept_written_out_addresses_and_leave_clean_text(spark):
    good = [f"Contact mail: user{n} [at] site{n} [dot] com thanks" for n in range(30)]
    clean = [f"we met (at) noon and left {n}" for n in range(30)]
    rows = find_personal_data(documents(spark, good + clean)).collect()
    assert sum(len(r.likely) for r in rows if r.row.doc_id < 30) == 30
    assert not any(r.likely for r in rows if r.row.doc_id >= 30)


def test_reliabilities_are_recovered_from_votes():
    votes = {(1, 1, 1): 80, (1, 1, 0): 15, (0, 0, 0): 90, (0, 0, 1): 12, (1, 0, 0): 4}
    truth = estimate_truth(votes)
    assert truth[1, 1, 1] > 0.95 and truth[1, 1, 0] > 0.7 and truth[0, 0, 0] < 0.05 and truth[0, 0, 1] < 0.4


def test_certain_spans_equal_a_plain_search(spark):
    """Random texts over the characters of addresses and numbers, searched with simpler patterns."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
        "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def right(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if at % 2 == 0 else sum(divmod(2 * d, 10)) for at, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    rng = random.Random(5)
    texts = ["".join(rng.choice(rng.choice(("0123456789", "01 -", "1.2.", "a@b.c", "+1 (5)", "é\n"))) for _ in range(rng.choice((30, 300)))) for _ in range(300)]
    for r in find_personal_data(documents(spark, texts)).collect():
        text = texts[r.row.doc_id]
        expected = {(kind, m.start(), m.end()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if right(kind, m[0])}
        assert {(s.kind, s.start, s.end) for s in r.certain} == expected


def test_tokens_and_accounts_are_likely(spark):
    rng = random.Random(4)
    secret = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(30)]
    account = [str(rng.randrange(3 * 10**15, 9 * 10**15)) for _ in range(30)]
    clean = ["ISBN 9783161484100 was printed", "Donaudampfschifffahrtsgesellschaft in 2024", "see /docs/release-notes/2024-10-01/index", "1 2 3 4 5", "total 123456789012"]
    rows = {r.row.doc_id: r for r in find_personal_data(documents(spark, [f'here is token = "{s}" or {a} then' for s, a in zip(secret, account)] + clean)).collect()}
    for n, (s, a) in enumerate(zip(secret, account)):
        assert {("secret", s)} | ({("account", a)} if not rows[n].certain else set()) == spans(rows[n], "likely")
    assert not any(rows[30 + n].likely for n in range(len(clean)))
