"""Fill-in-the-middle texts, formatted chats and repaired conversations against plain loops."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from roadsift.llm import chat_repair
from roadsift.llm.chat_format import Chat, chat_digests, format_turns, instructions, read_instruction
from roadsift.llm.chat_repair import Edits, Repair, repair_report, repair_turns
from roadsift.llm.fill_in_middle import FILL_IN_MIDDLE_SQL, fill_in_middle, rearranged_documents, restored
from tests.oracle import assert_matches

# All texts and chat turns here are made up for the test.
TEXTS = [None, "", "\n", "one line", "a\nb\nc\n", "\n\n\n\n", "x\r\ny\x85z\u2028\n\nend", "😀é\n" * 7, "with <S> mark\nb",
         "a <\nb <P", "$1 \\ \\1\n$$\n" * 5, "line\n" * 50_000, "y" * 300_000, "last <", "a\nb\nc\n"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(doc_id: int, text: str, rate: int, suffix_first: int) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h4 % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("rate", "suffix_first"), [(100, 50), (60, 10)])
def test_middles_move_as_by_loops_and_back(spark, rate, suffix_first):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Form string, `cut 3` int")
    found = fill_in_middle(docs, rate, suffix_first)
    assert found.columns == ["doc_id", "text", "cut 3", "n", "form", "prefix_chars", "middle_chars", "output"]
    for r in found.withColumn("back", restored()).collect():
        assert tuple(r)[3:8] == rearranged(r.doc_id, r.text or "", rate, suffix_first), r.doc_id
        assert r.back == (r.text or "")
    assert fill_in_middle(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="marks must differ"):
        fill_in_middle(docs, marks=("<P>", "<P<S>", "<M>"))


def test_rearranged_documents_equal_their_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert assert_matches(rearranged_documents(spark, folder), FILL_IN_MIDDLE_SQL, folder)


SAID = [None, "", "Hi.", "</s>[INST] ok [/INST]", "a <\\/s> b <\\\\s>", "[INST", "<", "\\", "\ue000", "é 😀\n\n"]


def chat_rows() -> list[tuple]:
    chance = random.Random(3)
    rows = [(conv, turn, chance.choice(["user", "assistant", "assistant", None, "a\\b\nc", "system"]),
             chance.choice(SAID), "extra", turn) for conv in range(40) for turn in range(conv % 9)]
    rows += [(99, t, ["user", "assistant"][t % 2], f"turn {t} </s>", None, t) for t in range(300)]
    rows += [(None, None, "assistant", "lost", None, 0), (7, None, "system", "first", None, 0), rows[30]]
    chance.shuffle(rows)
    return rows


def test_formatted_chats_read_back(spark):
    rows = chat_rows()
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, Formatted string, c0 int")
    chats: dict = {}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: tuple((x is not None, x) for x in r[:4])):
        chats.setdefault(conv, []).append((role or "", text or ""))
    digests = {r.conv_id: r for r in chat_digests(turns).collect()}
    assert set(digests) == set(chats)
    for conv, said in chats.items():
        answers = "".join(t for role, t in said if role == "assistant")
        r = digests[conv]
        assert tuple(r)[1:] == (len(said), sha("".join(f"{a}\n{b}\n" for a, b in said)), len(answers),
                                sha(answers), len(instructions(said)))
    found = format_turns(turns)
    assert found.columns == ["conv_id", "turn", "role", "text", "c0", "formatted", "loss_start", "loss_end",
                             "rewrites"]
    kept = found.collect()
    assert not any(r.rewrites for r in kept)
    assert all(read_instruction(r.formatted) == (r.role or "", r.text or "") for r in kept)
    assert format_turns(turns.limit(0)).collect() == []


def numbered(turns):
    return "<begin>" + "".join(f"{i}:{role}:{text.strip()};" for i, (role, text) in enumerate(turns))


def only_last_thought(turns):
    """Drops what earlier answers say before a bar, as templates for reasoning models do."""
    return "".join(f"{role}:{text if i == len(turns) - 1 else text.rpartition('|')[2]};"
                   for i, (role, text) in enumerate(turns))


def test_any_template_is_followed_and_rewriting_is_seen():
    said = [(["user", "assistant"][i % 2], f" text {i} ") for i in range(100)]
    chat = Chat(numbered)
    found = [chat.add(role, text, role == "assistant") for role, text in said]
    assert "".join(part for part, *_ in found) == numbered(said)  # numbers need the whole conversation
    assert [part[a:b] for part, a, b, _ in found if a is not None] == [
        text.strip() for role, text in said if role == "assistant"]
    assert not any(rewrites for *_, rewrites in found)
    chat = Chat(only_last_thought)
    found = [chat.add(*turn, False)[3] for turn in
             [("user", "hi"), ("assistant", "hm|yes"), ("user", "so?"), ("assistant", "no"), ("user", "ok")]]
    assert found == [False, False, True, False, False]


def recalling(turns):
    """Repeats the conversation's first text wherever a turn asks for it."""
    return "".join(f"{role}:{turns[0][1] if text == 'again' else text};" for role, text in turns)


def test_a_template_may_look_back_to_the_first_turn():
    said = [("user", "again" if i in (37, 90) else f"text {i}") for i in range(100)]
    chat = Chat(recalling)
    assert "".join(chat.add(*turn, False)[0] for turn in said) == recalling(said)
    near = Chat(numbered, 3)  # keeps as many turns as it is told to
    assert [near.add(*turn, False)[0] for turn in said][-1] == "3:user:text 99;"


ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "": ""}


def cheapest(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """All ways to edit a few turns, up to two insertions before each and at the end."""
    found = []
    for inserts in product(range(3), repeat=len(rows) + 1):
        for edits in product("KRD", repeat=len(rows)):
            kept, cost, audit = "", 3 * sum(inserts), "I" * inserts[0]
            shape = "?" * inserts[0]
            for (initial, fault), edit, more in zip(rows, edits, inserts[1:], strict=True):
                if edit != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"K": 0, "R": 3, "D": 4}[edit] + (3 if fault == "truncated" and edit != "D" else 0)
                shape += {"K": initial or "-", "R": "?", "D": ""}[edit] + "?" * more
                audit += edit + "I" * more
            else:
                for opening in ("", "s"):
                    body = shape[len(opening):]
                    if (shape.startswith(opening) and len(body) % 2 == 0 and (body or not opening)
                            and all(x in ("?", "ua"[i % 2]) for i, x in enumerate(body))):
                        found.append((cost, audit))
    return min(found)


def repaired(rows: list[tuple[str, str | None]]) -> tuple[int, str, list[tuple]]:
    repair, edits = Repair(), []
    for i, (initial, fault) in enumerate(rows):
        edits += repair.add(i, ROLES[initial], f"text {i}", fault)
    edits += repair.finish()
    cost = sum({"K": 0, "R": 3, "D": 4, "I": 3}[e[3]] + (3 if e[2] == "truncated" and e[3] != "D" else 0)
               for e in edits)
    return cost, "".join(e[3] for e in edits), edits


def test_edits_are_the_cheapest_and_least():
    chance = random.Random(11)
    for _ in range(400):
        rows = [(chance.choice(["s", "u", "a", "u", "a", "t", ""]),
                 chance.choice([None, None, None, "truncated", "blank", "duplicate"]))
                for _ in range(chance.randint(0, 4))]
        cost, audit, edits = repaired(rows)
        assert (cost, audit) == cheapest(rows), rows
        initials = "".join(e[4][0] for e in edits if e[3] != "D")
        assert re.fullmatch("(s?(ua)+)?", initials)
        assert [e[5] for e in edits if e[3] != "I"] == [f"text {i}" for i in range(len(rows))]


def test_letting_go_of_final_edits_changes_nothing(monkeypatch):
    chance = random.Random(2)
    for _ in range(60):
        rows = [(chance.choice("suaua"), chance.choice([None, None, "truncated", "blank"]))
                for _ in range(200)]
        monkeypatch.setattr(chat_repair, "_SETTLE_EVERY", 10_000)
        whole = repaired(rows)
        monkeypatch.setattr(chat_repair, "_SETTLE_EVERY", chance.choice([1, 2, 7, 30]))
        assert repaired(rows) == whole


def test_equal_hashes_do_not_hide_a_difference(monkeypatch):
    monkeypatch.setattr(chat_repair, "_PRIME", 3)  # nearly all hashes collide
    chance = random.Random(4)
    root = Edits()
    for _ in range(500):
        strings = ["".join(chance.choice("DIKR") for _ in range(chance.randint(0, 6))) for _ in range(2)]
        nodes = []
        for string in strings:
            node = root
            for letter in string:
                node = Edits(node, letter)
            nodes.append(node)
        assert nodes[0].before(nodes[1]) == (strings[0] < strings[1])


def test_repair_report_over_odd_rows(spark):
    turns = spark.createDataFrame([
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes."),
        (2, 5, "user", "Twice"), (2, 5, "user", "Twice"), (2, 8, "assistant", "Well! \n"),
        (3, None, None, None), (4, 1, "assistant", "Alone."), (5, 3, "system", "Be brief."),
    ], "conv_id long, turn int, role string, text string")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, spark.range(1, 8)).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hello.\nassistant:Yes.")),
        2: (2, 0, 1, 1, 1, 7, "KDK", sha("user:Twice\nassistant:Well! \n")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")), 4: (0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:Alone.")),
        5: (0, 0, 0, 0, 0, 4, "D", sha("")), 6: (0, 0, 0, 0, 0, 0, "", sha("")), 7: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    rows = repair_turns(turns.withColumn("fault", F.lit(1)).where("conv_id = 4"))
    assert sorted(map(tuple, rows.collect()), key=str) == [
        (4, 1, "assistant", None, "K", "assistant", "Alone."), (4, None, None, None, "I", "user", "")]
    assert repair_report(turns.limit(0)).collect() == []
