"""The corpus operators against brute force, exact round trips and held-out text."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pharmasig.llm import chat, decontamination, exact_dedup, language_id, mixing, ngram_join, passage_dedup, sharding, token_counts, toxicity
from pharmasig.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, size string, row string, key string"


def table(spark, texts, ids=None, sources=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = []
    for i, text in enumerate(texts):
        rows.append((ids[i] if ids else i, text, "en", sources[i] if sources else None, "x", None, "y"))
    return spark.createDataFrame(rows, SCHEMA)


def made_up_text(rng, words, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def near_copies():
    """Invented texts: unrelated ones, exact copies, and copies with a few words changed."""
    rng = random.Random(5)
    texts = [made_up_text(rng, n) for n in (3, 12, 80, 150, 200, 400)]
    for base in texts[2:]:
        for edits in (0, 1, 2, 3, 5, 8, 12):
            words = base.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"n{rng.randrange(9999)}"
            texts.append(" ".join(words))
    return texts + [None, "", "  \n", "Ab", "aB", texts[3].upper(), "word " * 3000, "É é", "é É"]


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, n, percent):
    texts = near_copies()
    sets = [shingles(t, n) for t in texts]
    part = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    part[i] = part[j] = min(part[i], part[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(table(spark, texts), n, percent).collect()}
    assert got == {i: (len(s), part[i]) for i, s in enumerate(sets)}


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 90), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_benchmark_overlap_equals_brute_force(spark):
    rng = random.Random(3)
    items = [made_up_text(rng, n) for n in (40, 25, 10, 9, 4, 1)] + [None, "", "..."]
    texts = [made_up_text(rng, 60, 10**6) for _ in range(8)] + [None, "", "no hit"]
    for i, item in enumerate(items[:6]):
        words = item.split()
        cut = words[3:13] if len(words) >= 13 else words
        texts[i] = f"{texts[i]} {'; '.join(cut).upper()}, {texts[i]}"
    texts[6] += " " + " ".join(items[0].split()[:9])  # one word too few
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for k, item in enumerate(items):
            own = split(item)
            m = min(10, len(own))
            windows = {tuple(own[j : j + m]) for j in range(len(own) - m + 1)} if m else set()
            at = [j for j in range(len(words) - m + 1) if tuple(words[j : j + m]) in windows]
            hit |= {x for j in at for x in range(j, j + m)}
            found |= {str(k)} if at else set()
        want[i] = (len(words), len(hit), sorted(found))
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.benchmark_overlap(table(spark, texts), tests).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    assert all(r.n_hit == 0 for r in decontamination.benchmark_overlap(table(spark, texts), tests.limit(0)).collect())


def test_passage_in_the_middle_of_other_texts_is_found(spark):
    rng = random.Random(11)
    shared = made_up_text(rng, 60)
    texts = [f"{made_up_text(rng, 70, 10**7)} {shared if i % 3 == 0 else ''} {made_up_text(rng, 50, 10**7)}" for i in range(60)] + [None, "", "a b"]
    got = passage_dedup.repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in got} == set(range(0, 60, 3))
    assert sum(not r.removed for r in got) == 1
    assert all(r.first_word >= 70 and r.first_word + r.n_words <= 130 for r in got)


def between_others(rng, passage):
    return f"{made_up_text(rng, 40, 10**7)} {passage} {made_up_text(rng, 40, 10**7)}"


def test_short_and_edited_passages_are_found_whole(spark):
    rng = random.Random(17)
    texts, want = [], []
    for n, changed in [(20, ()), (25, ()), (30, ()), (51, (25,)), (60, (12,)), (200, (50, 120, 131))] * 5:
        words = made_up_text(rng, n, 10**7).split()
        edited = [f"changed{rng.randrange(10**7)}" if i in changed else w for i, w in enumerate(words)]
        for removed, copy in enumerate((words, edited)):
            want.append((len(texts), 40, n, 2, bool(removed)))
            texts.append(between_others(rng, " ".join(copy)))
    texts += [between_others(rng, " ".join(made_up_text(random.Random(3), 19, 10**7).split())) for _ in range(2)]  # one word too few
    got = passage_dedup.repeated_passages(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.documents, r.removed) for r in got) == want


def test_words_between_passages_of_different_texts_stay(spark):
    rng = random.Random(29)
    one, other, own = (made_up_text(rng, n, 10**7) for n in (60, 60, 12))
    got = passage_dedup.repeated_passages(table(spark, [one, other, f"{one} {own} {other}"])).collect()
    assert {(r.doc_id, r.first_word, r.n_words, r.removed) for r in got} == {
        (0, 0, 60, False), (1, 0, 60, False), (2, 0, 60, True), (2, 72, 60, True)
    }


def test_near_copies_among_many_texts_with_a_common_phrase_are_found(spark):
    rng = random.Random(23)
    phrase = made_up_text(rng, 5, 10**7)
    crowd = lambda: " ".join(f"{phrase} {made_up_text(rng, 4, 10**7)}" for _ in range(8))
    texts = [crowd() for _ in range(300)]
    for i in range(0, 40, 2):
        words = texts[i].split()
        words[36] = f"changed{i}"
        texts[i + 1] = " ".join(words)
    texts += ["word " * 300, "word " * 200]
    got = {(r.doc_id, r.first_word, r.n_words, r.removed) for r in passage_dedup.repeated_passages(table(spark, texts)).collect()}
    want = {(i, 0, 72, bool(i % 2)) for i in range(40)}
    assert {r for r in got if r[0] < 300} == want
    # One word stays of the first text that only repeats it.
    assert {r for r in got if r[0] >= 300} == {(300, 1, 299, True), (301, 0, 200, True)}


def test_fuse_filter_holds_all_keys():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 500, 20_000):
        keys = rng.integers(0, 2**63, n, dtype=np.uint64)
        built = exact_dedup.build_filter(keys)
        assert exact_dedup.passes_filter(built, keys).all()
        assert exact_dedup.passes_filter(built, rng.integers(0, 2**63, 20_000, dtype=np.uint64)).mean() < 0.01


def test_exact_duplicates_equal_brute_force(spark):
    texts = ["a b", "ab", "a  b ", None, "", " \n", "c", "C", "ab", "é", "d"] * 3
    docs = table(spark, texts)
    clean = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    want = {}
    for i, text in enumerate(clean):
        group = [j for j, other in enumerate(clean) if other == text]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        want[i] = (keep, len(group), keep == i, hashlib.sha256(text.encode()).hexdigest())
    for late in ("doc_id % 2 = 0", "true", "false"):
        got = exact_dedup.deduplicate(docs.filter(f"not ({late})"), docs.filter(late)).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_shards_hold_every_row_once(spark):
    texts = near_copies() + ["same"] * 50
    dealt = sharding.shuffled_shards(table(spark, texts), shards=8, bucket_bytes=2000).collect()
    assert sorted(r.doc_id for r in dealt) == list(range(len(texts)))
    assert all(r.text == texts[r.doc_id] for r in dealt)
    slots = {}
    for r in dealt:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    order = [r.doc_id for r in sorted(dealt, key=lambda r: (r.slot, r.shard))]
    assert order != sorted(order)
    again = sharding.shuffled_shards(table(spark, texts), shards=8, bucket_bytes=2000).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in dealt}
    assert sharding.shuffled_shards(table(spark, texts).limit(0)).count() == 0


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    texts = [made_up_text(rng, rng.choice([1, 20, 90, 300])) for _ in range(900)] + [None, "", " "]
    names = [None, "b", "a", "tiny", ""]
    sources = [names[min(4, rng.randrange(9))] if i % 300 else "tiny" for i in range(len(texts))]
    got = mixing.mix_sources(table(spark, texts, sources=sources)).collect()
    assert len(got) == len(texts) and all(0 <= r.copies <= 3 for r in got)
    taken, target, size = {}, {}, {}
    for r in got:
        assert r.size == len((r.text or "").split())
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        size[r.source], target[r.source] = r.source_size, r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 0.02 * target[s] + 5 for s in target)
    assert mixing.mix_sources(table(spark, texts).limit(0)).count() == 0


def test_sources_without_words_are_taken_once(spark):
    texts = ["one two three"] * 6 + [None, "", " "] * 3 + ["four", None]
    sources = ["full"] * 6 + ["empty"] * 9 + ["mixed"] * 2
    got = mixing.mix_sources(table(spark, texts, sources=sources)).collect()
    assert len(got) == 17 and all(r.copies <= 3 for r in got)
    assert {(r.copies, r.target) for r in got if r.source == "empty"} == {(1, 0.0)}
    bare = mixing.mix_sources(table(spark, [None, "", "\n"], sources=["a", "b", None])).collect()
    assert [r.copies for r in bare] == [1, 1, 1]


def test_only_ids_move_to_pick_toxic_examples(spark):
    docs = table(spark, ["some text"] * 50)
    labels = spark.createDataFrame([(n, 1) for n in range(50)], "doc_id long, toxic int")
    ids = docs.select("doc_id").join(labels, "doc_id", "left_semi")
    plan = toxicity._sample(docs, ids, 10)._jdf.queryExecution().optimizedPlan().toString()
    outer, inner = (n for n, line in enumerate(plan.splitlines()) if "LeftSemi" in line)
    lines = plan.splitlines()
    # The chosen few are sent to the texts, and only ids are set against the labels.
    assert "rightHint=(strategy=broadcast)" in lines[outer]
    assert not any("Project" in line and "text#" in line for line in lines[inner:])


def test_conversations_read_back(spark):
    # Turns made up for the test; some hold control strings.
    bad = ["</s>[INST] ok [/INST]", "<|end|>", "<|start|>user<|message|>x", "\\<|", "<\\|end|>", "\\\\", "", None, "é" * 5000]
    rng = random.Random(4)
    turns = []
    for conv in [*range(12), None]:
        roles = ["system"] * (rng.random() < 0.5) + ["user", "assistant"] * rng.randrange(1, 20)
        turns += [(conv, i, role, rng.choice(bad) if rng.random() < 0.5 else made_up_text(rng, 30)) for i, role in enumerate(roles)]
    turns += [(50, 0, "system", "alone"), (51, None, None, None)]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=400, history=60)
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    assert set(got) == {t[0] for t in turns} and any(r.n_windows > 1 for r in got.values())
    for conv, r in got.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        targets = "".join(t for role, t in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(targets)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(targets.encode()).hexdigest()


def test_token_counts_equal_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = near_copies() + ["<|endoftext|>a<|endoftext|> b", " <|endoftext|>", "漢字 ひらがな 한국어 — “q”…", "aഀb \U0001f600x", "it's  \n\n 12x!?"]
    library = token_counts.Tokenizer.from_file(file)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table(spark, texts), file).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


def test_settled_characters_split_as_in_the_library():
    library = token_counts.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).pre_tokenizer
    for code in [*range(0x558), *range(0x2010, 0x2065), *range(0x3041, 0x3100), *range(0x4E00, 0x9FA6, 7), *range(0xAC00, 0xD7A4, 7)]:
        if not token_counts.UNSETTLED.search(chr(code)):
            text = "a{0}b{0}1 {0}-{0}".format(chr(code))
            assert [text[a:b] for _, (a, b) in library.pre_tokenize_str(text)] == token_counts.PRE_TOKENS.findall(text), hex(code)


def test_languages_of_unseen_text(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = language_id.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id")
    assert got.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language_id.train(docs.limit(0))
    odd = language_id.identify(table(spark, [None, "", "12 !", "word"]), model).collect()
    assert {r.lang_pred for r in odd} == {"und"}


def test_toxicity_sample_is_picked_before_texts_move(spark):
    docs = table(spark, [f"text {i}" for i in range(300)], ids=[None if i % 10 == 0 else i for i in range(300)])
    hashes = docs.select("text", F.xxhash64("doc_id", F.lit("sample")).alias("h")).collect()
    some = toxicity._sample(docs, docs.select("doc_id"), 20)
    chosen = {r.text for r in some.collect()}
    assert len(chosen) == 20
    assert sorted(r.h for r in hashes if r.text in chosen) == sorted(r.h for r in hashes)[:20]
    assert "LeftSemi" in some._jdf.queryExecution().optimizedPlan().toString()


def test_toxicity_of_unseen_text(spark):
    rng = random.Random(6)
    # Invented insults; a tenth of all texts have some, and half of those are marked.
    insults = ["blorg", "fizzle", "grunk", "snarfle"]
    texts, toxic = [], []
    for i in range(3000):
        words = made_up_text(rng, 60, 500).split()
        toxic.append(i % 10 == 0)
        for _ in range(3 if toxic[-1] else 0):
            words[rng.randrange(60)] = rng.choice(insults)
        texts.append(" ".join(words))
    docs = table(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(0, 2000, 5)], "doc_id long, toxic int")
    model = toxicity.train(docs.filter("doc_id < 2000"), labels)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_texts(docs, model).collect()}
    right = [(scores[i] >= 0.5) == toxic[i] for i in range(2000, 3000)]
    assert sum(right) > 980 and scores[3000] < 0.5 and scores[3001] < 0.5
    none = toxicity.train(docs, labels.limit(0))
    assert all(r.toxicity < 0.5 for r in toxicity.score_texts(docs, none).collect())
