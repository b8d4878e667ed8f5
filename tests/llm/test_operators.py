"""Every corpus operator against a plain version of itself, on small tables made up here with odd rows in them."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardpricer.llm import bpe, components, hmm, jaccard_join, language, line_dedup, mixing, pii, quality, sharding, topk

SCHEMA = "doc_id long, text string, lang string, source string, slot string, kept string"
WORD = re.compile("[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    """Invented prose with near copies, exact copies, nulls, an empty and a very long text."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghijkl", k=draw.randint(2, 7))) for _ in range(400)]
    found = [" ".join(draw.choices(words, k=draw.randint(60, 160))) for _ in range(30)]
    for k in range(12):
        copy = found[k % 3].split(" ")
        copy[draw.randrange(len(copy))] = f"changed{k}"
        found.append(" ".join(copy))
    return [*found, found[0], found[0].upper(), None, "", " \n\t ", "one two", "one two", " ".join(draw.choices(words, k=30_000)), "x" * 50_000]


@pytest.fixture(scope="module")
def docs(spark):
    sources = ("a", "b", None)
    rows = [(k, text, "en" if k % 7 else None, sources[k % 5 % 3], "extra", "extra") for k, text in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[4], (None, "no id here", "en", "a", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_top_products_match_brute_force(spark):
    draw = random.Random(1)
    rows = [(k, [draw.uniform(-1, 1) for _ in range(6)]) for k in range(900)]
    rows += [(k, rows[7][1]) for k in range(900, 1300)]  # ties
    odd = [(2000, None), (2010, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2020, [math.nan] * 6), (2030, [math.inf] * 6), (None, [1.0] * 6), (2040, [1.0, 2.0])]
    df = spark.createDataFrame([*rows, rows[20], *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in topk.top_products(df, F.col("vec_id") % 10 == 0, shard_rows=300, block_rows=50).collect():
        found.setdefault(r.query_id, []).append((r["rank"], -r.score, r.vec_id))
    whole = {k: [math.floor(256 * x) for x in v] for k, v in rows}
    for k in range(0, 1300, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[k], v, strict=True)), i) for i, v in whole.items() if i != k)[:5]
        assert sorted(found[k]) == [(n + 1, *x) for n, x in enumerate(best)]
    assert set(found) == set(range(0, 1300, 10))
    assert topk.top_products(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_products_beyond_the_whole_numbers_of_doubles_are_exact(spark):
    draw = random.Random(9)
    rows = [(k, [draw.choice((-1, 1)) * 2.0**21 + draw.randrange(99) / 256 if k % 3 else draw.random() for _ in range(4)]) for k in range(600)]
    rows += [(600 + k, rows[1][1]) for k in range(20)]
    whole = {k: [math.floor(256 * x) for x in v] for k, v in rows}
    found = {}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for r in topk.top_products(df, F.col("vec_id") % 20 == 0, shard_rows=100).collect():
        found.setdefault(r.query_id, []).append((r["rank"], -r.score, r.vec_id))
    for k, mine in found.items():
        best = sorted((-sum(a * b for a, b in zip(whole[k], v, strict=True)), i) for i, v in whole.items() if i != k)[:5]
        assert sorted(mine) == [(n + 1, *x) for n, x in enumerate(best)]
    assert len(found) == 31


def test_repeated_passages_go_and_the_first_stays(spark, nothing):
    draw = random.Random(2)
    line = lambda n: " ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(n))
    passage = "\n".join([line(25), line(30)])
    own = [f"{line(20)}\n{line(4)}" for _ in range(5)]
    rows = [(k, f"{x}\n{passage}\nend {k}") for k, x in enumerate(own)] + [(7, None), (8, ""), (9, "\n\n\n"), (10, own[0]), (11, "fresh"), (11, "fresh")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed_chunks", F.lit("old"))
    left = {r.doc_id: r.text for r in line_dedup.remove_repeats(df).collect()}
    assert left[0] == rows[0][1]
    for k in range(1, 5):
        assert left[k] == f"{own[k]}\nend {k}"
    assert (left[7], left[8], left[9], left[11]) == (None, "", "\n\n\n", "fresh")
    assert own[0].split("\n")[0] not in left[10]
    assert line_dedup.remove_repeats(nothing).count() == 0


def test_repeated_passages_of_short_lines_go_to_the_last_line(spark):
    draw = random.Random(8)
    line = lambda: " ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(draw.choice([2, 3, 8, 14])))
    rows, want = [], {}
    for k in range(60):
        whole = [line() for _ in range(12)]
        low = draw.randrange(6)
        passage = whole[low : low + draw.randrange(4, 7)] if k % 3 else whole
        own = [] if k % 3 == 0 else [line(), line(), ""]
        rows += [(k, "\n".join(whole)), (100 + k, "\n".join([*own, *passage, *own[:1]]))]
        want[100 + k] = "\n".join([*own, *own[:1]])
    # lines that are common one by one, but never follow each other as in an earlier text
    rows += [(300, "yes\nno"), (301, "no\nperhaps"), (302, "yes\nno\nperhaps"), (303, "a single short line of some fifty characters or so"), (304, "a single short line of some fifty characters or so")]
    left = {r.doc_id: r.text for r in line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == dict(rows) | want


def test_slots_are_shared_evenly_and_mostly_stay(docs, nothing):
    before, after = sharding.fill_table(10, 1009), sharding.fill_table(11, 1009)
    assert set(Counter(before).values()) <= {100, 101}
    assert sum(a == b for a, b in zip(before, after, strict=True)) > 750
    placed = sharding.place(docs, "doc_id", shards=10, slots=1009).collect()
    assert len(placed) == docs.count() and all(r.shard == before[r.slot] for r in placed)
    assert sharding.place(nothing, "doc_id").count() == 0
    with pytest.raises(ValueError):
        sharding.fill_table(3, 1000)


def test_tokens_equal_the_library(spark, docs, nothing):
    library = Tokenizer.from_file(TOKENIZER)
    odd = ["<|endoftext|>x <|ENDOFTEXT|>", "ΣΑΣ İ ǅ \x1c a\x1db\x85c", "é ́a 한글 👩‍👩‍👧", "it's I'LL can't''s 12345 ½"]
    df = docs.unionByName(spark.createDataFrame([(k + 900, x) for k, x in enumerate(odd)], "doc_id long, text string"), allowMissingColumns=True)
    for r in bpe.decode(bpe.encode(df, TOKENIZER), TOKENIZER).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(nothing, TOKENIZER).count() == 0


def test_words_of_earlier_texts_are_not_encoded_again():
    with open(TOKENIZER, encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    codec.encode(["stones and rivers , ."])
    encoded = codec.word.cache_info().misses
    ids = codec.encode(["Stones, rivers."])[0]
    assert codec.word.cache_info().misses == encoded
    assert np.frombuffer(ids, np.int32).tolist() == Tokenizer.from_file(TOKENIZER).encode("Stones, rivers.", add_special_tokens=False).ids


def test_languages_follow_text_then_evidence(spark, nothing):
    draw = random.Random(4)
    sets = {"en": ["the", "house", "with", "which", "they"], "de": ["und", "nicht", "auch", "straße", "zwischen"]}
    rows = [(k, " ".join(draw.choices(sets[x], k=30)), x, f"{x}.example") for k, x in enumerate(["en", "de"] * 40)]
    rows += [(100, "they which the house with", None, None), (101, "und nicht auch zwischen und", "en", "de.example"), (102, None, "en", "en.example"), (103, "12 % 34", "de", None), (104, "zqxj vkqz xxqj zzkq " * 20, None, "en.example")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string").withColumn("language", F.lit(1))
    found = {r.doc_id: r.language for r in language.identify(df, declared=F.col("lang"), host=F.col("host"), languages=("de", "en")).collect()}
    assert all(found[k] == x for k, _, x, _ in rows[:80])
    assert [found[k] for k in range(100, 105)] == ["en", "de", "und", "und", "und"]
    assert language.identify(nothing, declared=F.col("lang")).count() == 0


@pytest.mark.parametrize("cell_sets", [4, 4000])
def test_near_copy_groups_match_brute_force(docs, nothing, cell_sets):
    rows = [r for r in docs.select("doc_id", "text").collect() if r.doc_id is not None]
    words = {r.doc_id: tokens(r.text) for r in rows}
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in words.items()}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = jaccard_join.group_similar(docs, cell_sets=cell_sets).collect()
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
    assert jaccard_join.group_similar(nothing).count() == 0


def test_sets_about_as_large_as_a_head_find_partners_at_the_threshold(spark):
    rows, sizes = [], {}
    for n in range(60, 67):
        for other in {n * 5 // 4, n * 5 // 4 - 1}:  # similarity 0.8 or just above
            for _ in range(8):
                k = len(rows)
                words = [f"w{k}x{j}" for j in range(other + 4)]
                rows += [(k, " ".join(words[: n + 4])), (k + 1, " ".join(words))]
                sizes |= {k: n, k + 1: other}
    found = jaccard_join.group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (n, k - k % 2) for k, n in sizes.items()}


def test_one_row_of_each_near_copy_group_stays(spark, nothing):
    draw = random.Random(9)
    texts = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(80)) for _ in range(6)]
    near = [f"{x} more" for x in texts]
    rows = [(1, texts[0]), (1, texts[0]), (2, near[0])]  # a row that repeats id and text
    rows += [(3, texts[1]), (4, near[1]), (4, texts[2])]  # one id, of which only one row is a copy
    rows += [(None, texts[3]), (5, near[3]), (None, near[3])]  # copies without an id
    rows += [(None, texts[4]), (None, near[4]), (None, texts[5]), (6, None), (7, "")]
    left = jaccard_join.drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sure = [(1, texts[0]), (3, texts[1]), (4, texts[2]), (5, near[3]), (None, texts[5]), (6, None), (7, "")]
    assert len(left) == len(sure) + 1 and set(sure) < {tuple(r) for r in left}
    assert sum(r.text in (texts[4], near[4]) for r in left) == 1
    assert jaccard_join.drop_similar(nothing).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(100, 101), (101, 101)], "a long, b long"))
    found = {r.node: r.component for r in components.connected(links).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_mix_meets_its_targets(docs, nothing):
    sized, plan = mixing.plan_mix(docs, shards=4)
    rows = mixing.with_plan(sized, plan).collect()
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        taken = sum(r["size"] * r.copies for r in own)
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own)
    assert all(len(r.shards) == r.copies <= 3 and set(r.shards) <= set(range(4)) for r in rows)
    per_shard = Counter(s for r in plan.collect() for s in r.shards)
    assert max(per_shard.values()) - min(per_shard.values()) <= 1
    first, second = (sorted(map(str, mixing.mix(docs).collect())) for _ in range(2))
    assert first == second and len(first) == sum(r.copies for r in rows)
    assert mixing.mix(nothing).count() == 0


def test_quality_counts_and_adaptive_limits(spark, docs, nothing):
    for r in quality.count_texts(docs).collect():
        words, lines = WORD.findall(r.text or ""), [x for x in (r.text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
    draw = random.Random(5)
    rows = [(k, " ".join(f"{draw.choice('abcdef')}{draw.randrange(10**4)}" + "#$%" * (k % 10 == 0) for _ in range(80)), "en", "a") for k in range(300)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert all(r.kept == (r.doc_id % 10 != 0) and not r.base_failed for r in judged)
    assert quality.judge(nothing).count() == 0


def test_repetition_is_judged_by_what_is_normal_in_the_group(spark):
    def words(k, repeated):
        own = [f"w{k}x{j}" for j in range(100 - repeated)]
        return " ".join([*own, *own[:repeated]])

    def lines(k):
        own = [f"w{k}x{j} w{k}y{j}" for j in range(23)]
        return "\n".join(x for j, line in enumerate(own) for x in ([line, "the same"] if j < 17 else [line]))

    # in "a" one in twenty repeats 40% of its words and one in twenty 40% of its lines; in "b" that is common
    rows = [(k, words(k, 20) if k % 20 == 0 else lines(k) if k % 20 == 1 else words(k, 0), "en", "a") for k in range(400)]
    rows += [(k, words(k, k % 21), "en", "b") for k in range(400, 800)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert all(r.kept == (r.source == "b" or r.doc_id % 20 > 1) and not r.base_failed for r in judged)


def test_quality_limits_follow_the_quantiles_of_each_group(spark):
    draw = random.Random(6)

    def text(most):
        own = [f"w{draw.randrange(10**6)}" for _ in range(100)]
        return " ".join([*own, *own[: draw.randint(0, most)]])

    rows = [(k, text(10 if k % 2 else 4), "en", "ab"[k % 2], "old") for k in range(1200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    counted = quality.count_texts(df)
    limits = {r.source: r.repeat_rate_limits.high for r in quality.adaptive_limits(counted, ("lang", "source"), 200).collect()}
    for source in "ab":
        rates = sorted(r.n_repeat_words / r.n_words for r in counted.where(F.col("source") == source).collect())
        q25, q50, q93 = (rates[int(q * len(rates))] for q in (0.25, 0.5, 0.93))
        assert limits[source] == pytest.approx(q50 + max(0.2, 10 * (q93 - q25)), rel=0.15)
    assert limits["b"] > 1.3 * limits["a"]
    assert quality.judge(df).columns.count("kept") == 1


def test_every_declared_language_with_enough_texts_counts(spark):
    draw = random.Random(7)
    letters = {"it": "aeiolrnt", "nl": "eghijkvz", "en": "thswyaou"}
    text = lambda lang: " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(60))
    rows = [(k, text(lang), lang if k % 5 else None, lang) for k in range(90) for lang in [("it", "nl", "en")[k % 3]]]
    rows += [(90, text("it"), "xx", "it"), (91, None, "it", "und")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string")
    assert all(r.language == r.truth for r in language.identify(df, declared=F.col("lang")).collect())
    assert {r.language for r in language.identify(df.drop("lang")).collect()} == {"und"}


def test_only_the_beginnings_of_texts_count_as_starts():
    """Made-up class sequences of several windows; every text starts with class 0, which comes nowhere else."""
    model = hmm.Model.from_counts(np.ones(2), np.ones((2, 2)), np.ones((hmm.CLASSES, 2)))
    lengths = np.array([3 * hmm.WINDOW + 5, 7, hmm.WINDOW, 0])
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    classes = np.ones(bounds[-1], np.uint16)
    classes[bounds[:3]] = 0
    windows = list(hmm.cut(classes, bounds))
    assert sum(w.size for w, _ in windows) == bounds[-1]
    assert all(((w[:, 0] == 0) == begins).all() for w, begins in windows)
    assert sum(model.expected_counts(*w)[0].sum() for w in windows) == pytest.approx(3)


def test_likelihood_counts_and_held_out_gain(spark, docs, nothing):
    scored = hmm.score(docs.select("doc_id", "text"), learn="doc_id % 7 != 2").collect()
    counts = Counter()
    for r in docs.collect():
        if r.doc_id is not None and r.doc_id % 7 != 2:
            counts.update([*tokens(r.text), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    text = {r.doc_id: r.text for r in docs.collect()}
    for r in scored:
        own = [*tokens(text[r.doc_id]), "\n"]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    assert hmm.score(nothing.select("doc_id", "text"), learn="true").count() == 0

    draw = random.Random(6)  # two vocabularies that never meet in one text: states can tell them apart
    rows = [(k, " ".join(f"{'ab'[k % 2]}{draw.randrange(50)}" for _ in range(60))) for k in range(300)]
    scored = hmm.score(spark.createDataFrame(rows, "doc_id long, text string"), learn="doc_id % 7 != 2").filter("doc_id % 7 = 2").collect()
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored) + 5 * len(scored)


def test_personal_data_is_confirmed_by_checksums_and_context(spark, nothing):
    # all of these numbers, names and secrets are made up for the test
    cases = {
        "write to a.b@c.example, x@y": ["email:9:22"],
        "a@b.c_d@e.f": ["email:0:5", "email:5:11"],
        "from 10.0.0.255 and 10.0.0.256": ["ip:5:15"],
        "card 4111 1111 1111 1111 not 4111 1111 1111 1112": ["card:5:24"],
        "card 4111-1111-1111-1111.": ["card:5:24"],
        "é +1 (555) 010-9999 +12": ["phone:2:19"],
        "GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32": ["iban:0:27"],
        "ssn 123-45-6789": ["ssn:4:15"],
        "part 123-45-6789": [],
        "password=ab12cd34ef56ab78cd": ["secret:9:27"],
        "build ab12cd34ef56ab78cd": [],
        "SSNs: 123-45-6789, 987-65-4321": ["ssn:6:17", "ssn:19:30"],
        "SSNs: " + ", ".join(["123-45-6789"] * 9): [f"ssn:{k}:{k + 11}" for k in range(6, 120, 13)],
        "123-45-6789 is my social security number": ["ssn:0:11"],
        "123-45-6789 and, a good deal further on in the text, the ssn": [],
        "password=" + "0123456789abcdef" * 8: ["secret:9:137"],
        "tokens " + "ab12" * 16 + " and " + "cd34" * 16: ["secret:7:71", "secret:76:140"],
        "": [],
        None: [],
        "1" * 30_000 + "@" + "." * 9: [],
    }
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string").withColumn("pii", F.lit(0))
    for r in pii.find_spans(df).collect():
        assert [f"{x.kind}:{x.start}:{x.end}" for x in r.pii] == cases[r.text], r.text
    assert pii.find_spans(nothing).count() == 0
