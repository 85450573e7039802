"""Repeated lines, periodic runs and conversation repair against brute force, on rows made up for these tests."""

import heapq
import random
import re
import time
from collections import defaultdict

from cutover.llm import jaccard, personal_data
from cutover.llm.conversation_repair import cheapest_edits, repair_conversations, repair_digests
from cutover.llm.periodic_runs import collapse_runs, run_digests
from cutover.llm.repeated_lines import drop_repeated_lines

BLANKS = " \t\n\x0b\x0c\r"


def _lower(line):
    return "".join(c.lower() if c.isascii() else c for c in line)


def _runs(words):
    """All maximal runs, from comparing every word with all words after it."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for place, equal in enumerate(same):
            if not equal:
                if place + period - start >= max(12, 2 * period) and place > start:
                    found.setdefault((start, place + period - start), period)
                start = place + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force(spark):
    rng, texts = random.Random(1), [None, "", " \n\t", "one", "a b " * 5, "a b " * 6, "x " * 5000, "é ü " * 7, "aa bb cc dd ee ff " * 2]
    for _ in range(400):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.choice([5, 11, 12, 13, 40, 90]))]
        start = rng.randrange(len(words))
        period = 1 + (len(words) - start) // rng.randint(2, 9)
        texts.append(" ".join(words[:start] + [words[start + n % period] for n in range(len(words) - start)]))
    first, second = "a", "a b"
    for _ in range(8):
        first, second = second, f"{second} {first}"
    texts.append(second)
    rows = [(n, text, "clashing") for n, text in enumerate(texts)] + [(None, "a b " * 9, ""), (3, "b " * 20, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)
    got = sorted((r for r in collapse_runs(docs, "doc_id", "text").collect()), key=str)
    assert len(got) == len(rows)
    expected = []
    for key, text, _ in rows:
        words = [word for word in re.split("[ \t\n\x0b\x0c\r]+", text or "") if word]
        runs = _runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {place for start, length, period in runs for place in range(start + period, start + length)}
        expected.append((key, runs, " ".join(word for place, word in enumerate(words) if place not in gone)))
    assert sorted(((r[0], [tuple(run) for run in r[1]], r[2]) for r in got), key=str) == sorted(expected, key=str)
    assert collapse_runs(docs.where("false"), "doc_id", "text").isEmpty()


def test_longest_run_is_reported(spark):
    # Two runs of 12 words: the first of them counts. Without runs all its columns are null.
    docs = spark.createDataFrame([(1, "a b c " * 4 + "x y " * 6 + "end"), (2, "nothing here")], "doc_id int, text string")
    rows = {r.doc_id: r for r in run_digests(docs, "doc_id", "text").collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 12, 3, 4000) and tuple(rows[2])[1:6] == (0, None, None, None, None)


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(2)
    lines = ["Subscribe to our news", " subscribe TO our news\t", "short", "SHORT", "", "ÀÉÎ ten letters", "àéî ten letters", *(f"line number {n}" for n in range(30))]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(9))) for _ in range(60)] + [None, "", "\n\n", "Subscribe to our news\n" * 3000]
    rows = [(n, text, "clashing") for n, text in enumerate(texts)]
    rows += [(None, "line number 1\nonly without an id", ""), (None, "only without an id", ""), (5, "line number 2\nline number 1", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, line string").repartition(4)
    holders = defaultdict(set)
    for key, text, _ in rows:
        for line in (text or "").split("\n"):
            if len(line.strip(BLANKS)) >= 10:
                holders[_lower(line.strip(BLANKS))].add((key is None, key))
    expected = []
    for key, text, _ in rows:
        parts = (text or "").split("\n")
        kept = [line for line in parts if min(holders.get(_lower(line.strip(BLANKS)), {(key is None, key)})) == (key is None, key)]
        expected.append((key, len(parts), len(parts) - len(kept), "\n".join(kept)))
    found = drop_repeated_lines(docs, "doc_id", "text")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert drop_repeated_lines(docs.where("false"), "doc_id", "text").isEmpty()


def _cheapest(symbols):
    """Cost and letters of the best edits, from trying all of them in order of cost and letters."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, place, roles = heapq.heappop(waiting)
        if (place, roles[-1:]) in seen:
            continue
        seen.add((place, roles[-1:]))
        if place == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        options = [(5, "I", 0, role) for role in "ua"]
        if place < len(symbols):
            initial, fault = symbols[place]
            options.append((2, "D", 1, ""))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                options += [(extra, "K", 1, initial), *((1 + extra, "R", 1, role) for role in "ua")]
        for more, letter, step, role in options:
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(waiting, (cost + more, letters + letter, place + step, roles + role))


def test_edits_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(1500):
        symbols = [(rng.choice("suua "), rng.choice(["", "", "", "blank", "truncated"])) for _ in range(rng.randrange(8))]
        symbols = [symbol for symbol in symbols for _ in range(rng.choice([1, 1, 1, 4]))]
        assert cheapest_edits(tuple(symbols)) == _cheapest(symbols), symbols
    assert cheapest_edits((("u", ""),) * 10_001)[0] == 5_000 + 2


def test_conversations_are_repaired(spark):
    # All turns are made up for this test.
    turns = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
        2: [(0, "user", "Hi."), (0, "user", "Hi."), (3, "assistant", " \n"), (4, "assistant", "Well?"), (None, "user", None)],
        3: [(7, None, None)],
        4: [(1, "user", "Tell me."), (2, "assistant", "I was cut")],
        None: [(5, "assistant", "Lost."), (4, "user", "Found?")],
    }
    rows = [(key, *turn, "clashing") for key, held in turns.items() for turn in held]
    frame = spark.createDataFrame(rows, "conv bigint, n int, who string, what string, audit string").repartition(4)
    found = {r["conv"]: r for r in repair_conversations(frame, "conv", "n", "who", "what").collect()}
    assert {key: tuple(row)[1:8] for key, row in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 2, 1, 0, 3, 6, "DKDDK"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 1, 0, 4, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert [tuple(t) for t in found[2]["repaired"]] == [("user", "Hi."), ("assistant", "Well?")]
    assert found[3]["repaired"] == []
    assert repair_digests(frame.where("false"), "conv", "n", "who", "what").isEmpty()


def test_patterns_equal_their_plain_form_and_take_linear_time():
    # Made up for this test: characters that the patterns care about, in random order.
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(4)
    for alphabet in ("a1@.-", "12345.", "1 -+2(", "ab@..@c é"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(40)))
            expected = [(kind, *m.span()) for kind, pattern in plain.items() for m in re.finditer(pattern, text)
                        if kind == "email" or personal_data._holds(kind, m[0])]
            assert personal_data.find_patterns(text) == expected, text
    begin = time.process_time()
    for text in ("a" * 10**6 + " @", "1" * 10**6 + " .", "@a" * 500_000, "1." * 500_000, "+1" + "(" * 10**6, "a.b@" + "c" * 10**6):
        personal_data.find_patterns(text)
    assert time.process_time() - begin < 6


def test_one_row_of_each_group_of_near_copies_stays(spark):
    words = [f"w{n}" for n in range(200)]
    near = [*words[:100], "changed", *words[101:]]
    other = " ".join(f"x{n}" for n in range(50))
    rows = [(1, " ".join(words), 0), (2, " ".join(near), 1), (2, other, 2), (None, " ".join(near[:150] + words[150:]), 3), (None, other + " y z", 4),
            (3, None, 5), (3, "", 6), (1, "one", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row int")
    kept = jaccard.keep_one_of_similar(docs, "doc_id", "text")
    assert kept.columns == docs.columns and sorted(r["row"] for r in kept.collect()) == [0, 2, 5, 6, 7]
    assert jaccard.keep_one_of_similar(docs.where("false"), "doc_id", "text").isEmpty()
