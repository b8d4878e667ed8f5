"""Fingerprints, shared openings and repairs against plain versions, on texts and chat turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardpricer.llm import lexicon_match, prefix_trie, turn_repair

TURNS = "conv_id long, turn long, role string, text string, head string, ends string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(900)]
    found = [" ".join(draw.choices(words, k=draw.choice((40, 300)))) for _ in range(120)]
    return [*found, found[0], found[1].upper() + "!", None, "", "?!", "one", "x" * 40_000]


def fingerprints(spark, texts, lexicon_of=None):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fingerprint", F.lit("old"))
    lexicon = lexicon_match.build_lexicon(rows if lexicon_of is None else lexicon_of)
    return lexicon_match.add_fingerprint(rows, lexicon)


def test_fingerprints_tell_versions_from_other_texts(spark, texts):
    changed = [None if t is None else t.replace(" ", " new ", 1) for t in texts]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    mine, edited = (fingerprints(spark, t, docs).select("doc_id", "fingerprint") for t in (texts, changed))
    both = mine.join(edited.withColumnRenamed("fingerprint", "edited"), "doc_id")
    other = mine.select((F.col("doc_id") + 1).alias("doc_id"), F.col("fingerprint").alias("other"))
    like = both.join(other, "doc_id").select(
        "*",
        lexicon_match.likeness(F.col("fingerprint"), F.col("edited")).alias("near"),
        lexicon_match.likeness(F.col("fingerprint"), F.col("other")).alias("far"),
    )
    rows = {r.doc_id: r for r in like.collect()}
    assert all(rows[k].near > 0.6 and rows[k].far < 0.3 for k in range(1, 120))
    print_of = {r.doc_id: r.fingerprint for r in mine.collect()}
    assert print_of[0] == print_of[120] and print_of[1] == print_of[121] and print_of[122] == print_of[123]
    assert len({print_of[k] for k in (0, 1, 2, 122, 124, 125, 126)}) == 7
    assert rows[123].near == 1.0


def test_lexicon_holds_the_middling_words(spark):
    texts = [f"everywhere common{k % 4} rare{k}" for k in range(40)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    held = lexicon_match.build_lexicon(docs, band=(0.1, 0.5)).select(F.flatten("lexicon").alias("w")).first().w
    wanted = spark.range(4).select(F.xxhash64(F.concat(F.lit("common"), "id")).alias("w")).collect()
    assert sorted(held) == sorted(r.w for r in wanted)
    assert lexicon_match.add_fingerprint(docs.limit(0), lexicon_match.build_lexicon(docs.limit(0))).count() == 0


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    leaves, saved, found = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
        ends = sorted(c for c in members[path] if len(conversations[c]) == len(path))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        found.append((min(members[path]), len(path), parent, len(members[path]), len(children[path]), leaves[path], saved[path], digest))
        if path:
            children[path[:-1]].append(path)
    return sorted(found, key=str)


@pytest.mark.parametrize("container", [1, 4, 256])
def test_shared_openings_match_a_plain_trie(spark, container):
    draw = random.Random(container)
    conversations = {k: [(draw.choice(("user", "")), draw.choice(("a", "é", ""))) for _ in range(draw.randint(0, 6))] for k in range(150)}
    conversations |= {k: [("user", "same")] * 9 for k in range(9_000, 9_030)}
    rows = [(c, n, r or None, t or None, "x", "y") for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no id", None, None)], TURNS)
    nodes = prefix_trie.shared_openings(turns, everyone, container).collect()
    assert sorted(map(tuple, nodes), key=str) == plain_trie(conversations)


def test_no_conversations_have_no_openings(spark):
    assert prefix_trie.shared_openings(spark.createDataFrame([], TURNS)).count() == 0


def cheapest(turns, state=0, inserts=3, at=0, known=None):
    """All ways from here on, tried one after the other: (cost, letters, resulting turns)."""
    known = {} if known is None else known
    key = (state, inserts, at)
    if key not in known:
        found = [(0, "", ())] if at == len(turns) and state in turn_repair.COMPLETE else []

        def go(after, cost, letter, new, inserts, at):
            for total, letters, rest in filter(None, [cheapest(turns, after, inserts, at, known)]):
                found.append((total + cost, letter + letters, new + rest))

        for role, after in turn_repair.NEXT[state].items():
            full = turn_repair.ROLES.get(role)
            if inserts and full:
                go(after, 3, "I", ((full, ""),), inserts - 1, at)
            if at < len(turns) and turns[at].fault in (None, "truncated"):
                extra = 3 if turns[at].fault else 0
                if turns[at].role[:1] == role:
                    go(after, extra, "K", ((turns[at].role, turns[at].text),), 3, at + 1)
                if full:
                    go(after, 3 + extra, "R", ((full, turns[at].text),), 3, at + 1)
        if at < len(turns):
            go(state, 4, "D", (), 3, at + 1)
        known[key] = min(found, default=None)
    return known[key]


def random_turns(draw):
    found, seen = [], set()
    for n in range(draw.randint(0, 12)):
        said = (draw.choice(("user", "assistant", "user", "assistant", "system", "tool", "")), draw.choice(("a.", "b", " ", "c!", f"{n}.", f"{n}?")))
        found.append(turn_repair.Turn(n, *said, said in seen))
        seen.add(said)
    return found


def test_repairs_are_the_cheapest_and_first_in_the_alphabet():
    for seed in range(3_000):
        turns = random_turns(random.Random(seed))
        steps = list(turn_repair.repair_turns(turns))
        made = tuple((s.role, s.turn.text if s.turn else "") for s in steps if s.edit != "D")
        assert (sum(s.cost for s in steps), "".join(s.edit for s in steps), made) == cheapest(turns), seed


def test_edits_are_final_long_before_the_end():
    taken = 0

    def endless():
        nonlocal taken
        for taken in range(100_000):
            yield turn_repair.Turn(taken, ("user", "assistant")[taken % 2], "Fine.", False)

    steps = turn_repair.repair_turns(endless())
    for _ in range(50):
        next(steps)
    assert taken < 200


def test_repairs_of_a_table_with_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 5, "user", None),
        (2, None, None, "Who am I?"), (2, 3, "assistant", "No idea"), (3, 0, "user", " "), (None, 0, "user", "No id."),
    ]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    edits = turn_repair.repair(table)
    found = {r.conv_id: r for r in turn_repair.report(edits).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1])[1:] == (3, 1, 1, 0, 1, 8, "KKDD", digest("user:Hello?\nassistant:Yes."))
    assert tuple(found[2])[1:] == (0, 0, 0, 1, 1, 6, "RK", digest("user:Who am I?\nassistant:No idea"))
    assert (found[3].audit, found[3].repaired_sha256) == ("D", digest(""))
    assert found[None].audit == "KI"
    assert [r.text for r in edits.where("conv_id = 1 AND role IS NOT NULL").collect()] == ["Hello?", "Yes."]
    assert turn_repair.report(turn_repair.repair(table.limit(0))).count() == 0
