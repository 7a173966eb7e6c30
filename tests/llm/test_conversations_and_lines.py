"""Line dedup, prefix tree and conversation repair against plain versions, on small made-up rows with odd ones among them."""

import hashlib
import itertools
import random

import pyarrow as pa
import pytest

from tidemark.llm import prefix_trie, turn_repair
from tidemark.llm.queries import unrepeated_lines
from tidemark.llm.repeated_lines import drop_repeated_lines

BLANKS = " \t\n\v\f\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ---- lines --------------------------------------------------------------------------------

LONG = "\n".join(f"a line of the long text, number {i}" for i in range(30_000))
# Made-up documents; the number in front is the id.
DOCUMENTS = [(5, "Read the LICENSE first\nonly here, only once"), (2, " read the license first\t\nshort\nread the License first"), (9, "short\nshort"),
             (7, None), (8, ""), (3, "ÄÖÜ are not lowered\nümlaut ümlaut"), (4, "äöü are not lowered\nümlaut ümlaut\n"), (1, LONG), (6, LONG + "\nits end, not in the other"),
             (None, "Read the LICENSE first"), (10, "a repeat within one text\na repeat within one text"), (11, " " * 40 + "\n" + " " * 40), (12, " " * 40)]


def lines_by_hand(documents):
    keys = lambda text: [None if len(b := line.strip(BLANKS)) < 10 else "".join(c.lower() if "A" <= c <= "Z" else c for c in b) for line in (text or "").split("\n")]
    owner = {}
    for doc_id, text in documents:
        for key in keys(text) if doc_id is not None else ():
            owner[key] = min(owner.get(key, doc_id), doc_id)
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys(text)) if key is None or doc_id is None or owner[key] == doc_id]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("documents", [DOCUMENTS, DOCUMENTS[:1], [], DOCUMENTS[:3] * 2])
def test_lines_stay_in_their_first_document(spark, documents):
    # The last two columns have names that the operator uses itself.
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in documents], "doc_id long, text string, line string, drops int").repartition(5)
    got = [tuple(r) for r in drop_repeated_lines(rows).collect()]
    assert sorted(got, key=repr) == sorted(lines_by_hand(documents), key=repr)


def test_lines_of_landed_documents(spark, sf_dir):
    got = {tuple(r) for r in unrepeated_lines(spark, sf_dir("sf0.001")).collect()}
    rows = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").select("doc_id", "text").collect()
    assert got == {(i, n, gone, sha(text)) for i, text, n, gone in lines_by_hand([tuple(r) for r in rows])}
    assert sum(r[2] for r in got) > 0


# ---- prefixes -----------------------------------------------------------------------------

def turns_of(spark, rows):
    # The last column clashes with a name that the operators use themselves.
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, path string")


def random_turns(seed, conversations, longest):
    """Made-up turns with few different texts, so that many beginnings are shared; some are missing, NULL or doubled."""
    rng = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool", "s"]) if rng.random() < 0.3 else ("user", "assistant")[turn % 2]
            text = rng.choice(["Yes.", "No", "", None, " \n", "Ünder way!", "Go on? "])
            rows += [(conv, turn * rng.choice([1, 1, 1, 2]), role, text)] * rng.choice([1, 1, 1, 2])
    return rows


def ordered(rows):
    """Turns by conversation; rows with equal turns are taken by role and text."""
    found = {}
    for conv, turn, role, text in rows:
        found.setdefault(conv, []).append((turn is not None, turn or 0, role, text))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in found.items()}


def prefixes_by_hand(convs):
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node, below in members.items():
        inside = [n for n in members if n[:len(node)] == node]
        childless = [n for n in inside if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in inside if n)
        ends = sorted(c for c in below if len(convs[c]) == len(node))
        yield (min(below), len(node), min(members[node[:-1]]) if node else None, len(below), sum(len(n) == len(node) + 1 for n in inside),
               len(childless), saved, sha(",".join(map(str, ends))))


def test_prefixes_of_conversations(spark):
    rows = [(c, i, r or "", t or "") for c, i, r, t in random_turns(3, 60, 6)]
    rows = [(c, i, *t) for c, turns in ordered(rows).items() for i, t in enumerate(turns)]
    # Copies of one conversation, a very long one, and one without turns.
    rows += [(100 + c, i, "user", "Hello") for c in range(30) for i in range(3)] + [(200, i, "user", "") for i in range(300)]
    convs = ordered(rows) | {300: []}
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    with_nulls = [(c, i, r or None, t or None) for c, i, r, t in rows]
    got = prefix_trie.prefix_table(turns_of(spark, with_nulls), ids)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, prefixes_by_hand(convs)))


def test_runs_join_up():
    """Figures of a tree do not depend on where the sorted conversations are cut."""
    turn = lambda digest, size: digest.encode().ljust(16, b".") + size.to_bytes(8, "big")
    texts = {"a": turn("a", 3), "b": turn("b", 0), "c": turn("c", 7)}
    paths = sorted({"".join(p) for n in range(5) for p in itertools.product("abc", repeat=n) if sum(map(ord, p)) % 3})
    rows = [(1, b"".join(texts[c] for c in p), 1 + i % 3, 50 - i) for i, p in enumerate(paths)]
    batch = pa.RecordBatch.from_pylist([dict(zip(("chunk", "path", "n_convs", "first_id"), r)) for r in rows])

    def figures(limit):
        prefix_trie.RUN_TURNS, kept = limit, prefix_trie.RUN_TURNS
        try:
            total = {}
            for part in prefix_trie._nodes(iter([batch])):
                for n in part.to_pylist():
                    old = total.get(n["node"], {})
                    total[n["node"]] = ({c: old.get(c, 0) + n[c] for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")}
                                        | {"conv_id": min(old.get("conv_id", 99), n["conv_id"])})
            return total
        finally:
            prefix_trie.RUN_TURNS = kept

    whole = figures(10**6)
    assert len(whole) > 60 and all(figures(limit) == whole for limit in (1, 2, 7, 30))


def test_no_conversation_no_tree(spark):
    assert prefix_trie.prefix_table(turns_of(spark, [])).count() == 0


# ---- repair -------------------------------------------------------------------------------

def sound(roles):
    return roles == "" or roles.removeprefix("s") == "ua" * (len(roles.removeprefix("s")) // 2) != ""


def repairs_by_hand(turns):
    """The best of all edits of a few turns, and the turns it leads to."""
    best = None
    marks = [faults_by_hand(turns)[i] for i in range(len(turns))]
    new = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    for inserts in itertools.product(new, repeat=len(turns) + 1):
        if sum(map(len, inserts)) > len(turns) + 1:
            continue
        for edits in itertools.product("DKua", repeat=len(turns)):
            cost, audit, result = 3 * len(inserts[0]), "I" * len(inserts[0]), [(r, "") for r in inserts[0]]
            for (role, text), mark, edit, after in zip(turns, marks, edits, inserts[1:]):
                if edit != "D":
                    cost += {"blank": 999, "duplicate": 999, "truncated": 3, "": 0}[mark]
                    result.append((role if edit == "K" else {"u": "user", "a": "assistant"}[edit], text))
                cost += {"D": 4, "K": 0}.get(edit, 3) + 3 * len(after)
                audit += {"u": "R", "a": "R"}.get(edit, edit) + "I" * len(after)
                result += [(r, "") for r in after]
            if (best is None or (cost, audit) < best[:2]) and sound("".join(r[:1] for r, _ in result)):
                best = cost, audit, result
    return best


def faults_by_hand(turns):
    faults = []
    for i, (role, text) in enumerate(turns):
        bare = text.strip(BLANKS)
        faults.append("blank" if not bare else "duplicate" if (role, text) in turns[:i] else "" if bare[-1] in ".!?" else "truncated")
    return faults


@pytest.mark.parametrize("block, span", [(256, 4096), (2, 1)])
def test_repairs_are_the_cheapest(spark, monkeypatch, block, span):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    monkeypatch.setattr(turn_repair, "SPAN", span)
    rows = [r for r in random_turns(8, 40, 3)] + [(50, None, "user", "First?"), (50, 4, "assistant", "Second."), (51, None, None, None)]
    filled = [(c, i, " " if r is None else r, " " if t is None else t) for c, i, r, t in rows]
    convs = {c: turns for c, turns in ordered(filled).items() if len(turns) < 5}
    rows = [r for r in rows if r[0] in convs]
    ids = spark.createDataFrame([(c,) for c in [*convs, 99]], "conv_id long")
    got = {r["conv_id"]: r for r in turn_repair.repair_table(turns_of(spark, rows), ids).collect()}
    assert len(got) == len(convs) + 1
    assert tuple(got[99])[1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    for conv, turns in convs.items():
        cost, audit, result = repairs_by_hand(turns)
        faults = faults_by_hand(turns)
        numbers = {i for c, i, _, _ in rows if c == conv and i is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert tuple(got[conv])[1:] == (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
                                        sha("\n".join(f"{r}:{t}" for r, t in result))), turns


def test_long_conversations_are_repaired_in_blocks(spark):
    """A conversation over many blocks, with one fault in each of them."""
    turns = [(1, i, "user" if i % 2 == 0 or i % 300 == 299 else "assistant", f"Turn {i}.") for i in range(3000)]
    report, repaired = turn_repair.repair_conversations(turns_of(spark, turns))
    row = report.first()
    assert (row["illegal"], row["cost"], row["audit"].count("R"), len(row["audit"])) == (19, 30, 10, 3000)
    roles = [r["role"] for r in repaired.orderBy("place").collect()]
    assert roles == ["user", "assistant"] * 1500


def test_nothing_to_repair(spark):
    report, repaired = turn_repair.repair_conversations(turns_of(spark, []))
    assert (report.count(), repaired.count()) == (0, 0)
