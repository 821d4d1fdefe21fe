"""Corpus operators against plain-Python versions on small made-up rows, with
null, empty and repeated texts, clashing column names and empty tables."""

import os
import random
import time
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlake.llm import exact_copies, languages, mixing, near_copies, packing, pseudonyms, quality, repeats, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string"


@pytest.fixture(scope="module")
def rows():
    """Invented prose in two invented languages, with copies and odd rows."""
    rng = random.Random(5)
    words = {"aa": ["bako", "rilo", "meta", "suno", "pilar", "dove"], "zz": ["strk", "vlazh", "grund", "schop", "knecht"]}
    texts = []
    for i in range(60):
        lang = "aa" if i % 3 else "zz"
        texts.append((" ".join(rng.choice(words[lang]) + rng.choice(["", "", str(rng.randrange(99))]) for _ in range(rng.randrange(1, 120))), lang))
    texts += [texts[4], (texts[5][0] + " \n", "aa"), (texts[7][0][:400] + " end", "aa"), (None, None), ("", "aa"), (" \t", None), ("12 34", "zz")]
    return [(i, text, lang, f"s{i % 3}" if i % 7 else None, 0, "x", "y") for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def squeezed(text):
    return "".join(c for c in text or "" if c not in " \t\n\v\f\r")


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.substring(exact_copies.sha256(text), 1, 1)])
def test_exact_copies(docs, rows, digest):
    groups = defaultdict(list)
    for row in rows:
        groups[squeezed(row[1])].append((-len(row[1] or ""), row[0]))
    want = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    found = exact_copies.find_copies(docs, digest=digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == want and len(found) == len(rows)


def test_near_copies(docs, rows):
    prints = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 2]), 42) for k in range(max(1, len(words) - 1))] if words else [0]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 12) for i in prints}
    found = near_copies.near_copies(docs, shingle=2, distance=12).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == group


def test_trie_walk_over_many_subtrees(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(300)}
    values |= {v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in list(values)[:150]}
    frame = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    links = near_copies.linked_fingerprints(frame, distance=2, subtree=32).collect()
    joined = {frozenset((r.a % 2**64, r.b % 2**64)) for r in links}
    want = {frozenset((a, b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}
    root = {v: v for v in values}
    for _ in range(10):
        for a, b in map(tuple, joined):
            root[a] = root[b] = min(root[a], root[b])
    assert want and all(root[a] == root[b] for a, b in map(tuple, want)) and len(joined) <= len(want)


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 1])
def test_repeated_passages(docs, rows, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    seen, want = set(), {}
    for i, text, *_ in rows:
        body = (text or "").encode()
        gone = bytearray(len(body))
        for at in range(len(body) - 59):
            piece = body[at : at + 60]
            if piece in seen:
                gone[at : at + 60] = b"\1" * 60
            seen.add(piece)
        want[i] = bytes(b for b, g in zip(body, gone) if not g)
    found = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, threshold=60).collect()}
    assert found == want and sum(map(len, want.values())) < sum(len(r[1] or "") for r in rows)


def test_repeated_rows_do_not_remove_each_other(spark):
    text = " ".join(map(str, range(90)))
    twice = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [bytes(r.kept).decode() for r in repeats.remove_repeats(twice).collect()] == [text, text]


def test_quality(docs, rows):
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for i, text, *_ in rows:
        words = (text or "").split()
        runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(covered))
        assert found[i].base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (found[i].kept and found[i].base_failed)


def test_sharding_moves_records_only_to_the_new_shard(docs, rows):
    weights = [1.0, 2.0, 0.0, 1.0]
    found = sharding.shard_records(docs, weights).withColumn("grown", sharding.rendezvous_shard(F.col("doc_id"), weights + [1.0])).collect()
    slots = defaultdict(list)
    for r in found:
        assert r.grown in (r.shard, 4) and r.shard != 2
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_reaches_its_targets(docs):
    sized = docs.withColumn("size", F.length(F.coalesce("text", F.lit(""))))
    weights = mixing.repeating_weights(sized)
    first, again = (sorted(mixing.mix_sources(sized, weights).collect(), key=lambda r: r.doc_id) for _ in range(2))
    assert first == again
    taken, target, size = Counter(), {}, sum(r.size for r in first)
    for r in first:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(size)
    assert all(abs(taken[s] - target[s]) <= 1 + target[s] / 150 for s in target)


def test_small_sources_reach_their_targets(spark):
    rows = [(i, "large", 1000) for i in range(300)] + [(1000 + i, f"small{i // 4}", 5) for i in range(2000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken, target = Counter(), {}
    for r in mixing.mix_sources(sized, mixing.repeating_weights(sized), shards=8).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(target) == 501 and all(abs(taken[s] - target[s]) <= 1 + target[s] / 150 for s in target)


def test_blocks_go_to_the_highest_quotients(spark):
    rng = random.Random(7)
    # All between 256 and 1024 blocks of 16 tokens.
    target = {f"s{i}": rng.uniform(4096, 16384) for i in range(9)}
    quotas = mixing.shard_quotas(spark.createDataFrame(list(target.items()), "source string, target double"), shards=10).collect()
    assert {r.block for r in quotas} == {16} and len(quotas) == 90
    for shard in range(10):
        got = Counter()
        for r in quotas:
            got[r.source] += r.quota * (r.shard <= shard)
        seats = Counter()
        for _ in range(sum(got.values())):
            seats[max(target, key=lambda s: target[s] / (2 * seats[s] + 1))] += 1
        assert got == seats


def test_blocks_are_drawn_in_turn(spark):
    targets = spark.createDataFrame([("a", 1000, 2500.0), (None, 5000, 2500.0)], "source string, source_size long, target double")
    drawn = mixing.drawn_blocks(targets, mixing.shard_quotas(targets), seed=1).collect()
    times = {s: Counter(r.times for r in drawn if r.source == s) for s in ("a", None)}
    # Blocks of 4 tokens: 625 draws from 250 blocks, and from 1250.
    assert times == {"a": {2: 125, 3: 125}, None: {1: 625, 0: 625}}


def test_what_full_sources_leave_goes_to_the_others(spark):
    sizes = [("a", 1.0, 10), ("b", 1.0, 100), ("c", 2.0, 500), ("d", 2.0, 5000)]
    found = mixing.source_targets(spark.createDataFrame(sizes, "source string, weight double, source_size long"))
    assert {r.source: r.target for r in found.collect()} == {"a": 30, "b": 300, "c": 1500, "d": 3780}


VOCABULARY = [os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{ending}") for ending in ("tiktoken", "json")]


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY[1])
    odd = ["a  b", "x\n\ny z", " lead", "it's\ttab", "É ß 日本 !!", "end \n", "\n", "a \nb", "x<|endoftext|> y", "a" + " " * 1_200_000 + "b"]
    texts = {r[0]: r[1] for r in rows} | dict(enumerate(odd, 1000))
    frame = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(list(enumerate(odd, 1000)), "doc_id long, text string"))
    pieces = packing.tokenize(frame, *VOCABULARY, capacity=64)
    packed = packing.pack(pieces, capacity=64).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length <= 64
        ids[r.doc_id] += memoryview(bytes(r.ids)).cast("I").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= 1.01 * sum(r.length for r in packed) / 64 + 1


def test_packing_plan_uses_every_length_once():
    rng = random.Random(3)
    for capacity in (1, 7, 100):
        counts = Counter(rng.randint(1, capacity) for _ in range(500))
        used = Counter()
        plan = packing.packing_plan(counts, capacity)
        for lengths, times in plan:
            assert sum(lengths) <= capacity and times > 0
            for n in lengths:
                used[n] += times
        bound = -(-sum(n * k for n, k in counts.items()) // capacity)
        assert used == counts and sum(t for _, t in plan) <= 1.1 * bound + 1


def test_languages_of_unseen_texts(docs, rows):
    model = languages.learn_languages(docs.where("doc_id % 4 > 0"))
    found = {r.doc_id: r.lang_pred for r in languages.identify(docs, model).collect()}
    assert len(found) == len(rows)
    for i, text, lang, *_ in rows:
        if not any(c.isalpha() for c in text or ""):
            assert found[i] == "und"
        elif len(text) > 20:
            assert found[i] == lang


def test_copies_do_not_crowd_out_a_language(docs, spark):
    few = docs.where("length(text) > 20").select("text", "lang")
    copies = spark.range(100_000).select(F.lit("grund schop knecht").alias("text"), F.lit("zz").alias("lang"))
    model = languages.learn_languages(few.unionByName(copies), per_language=100)
    found = languages.identify(docs.where("lang = 'zz' and length(text) > 20"), model).collect()
    assert found and all(r.lang_pred == "zz" and r.score > 0.9 for r in found)


def test_toxic_words_are_learned(spark):
    # Made-up texts: the rude word is invented.
    rng = random.Random(9)
    texts = [[rng.choice("abcdefgh") * rng.randint(1, 6) for _ in range(40)] for _ in range(400)]
    for i in range(0, 400, 4):
        for _ in range(4):
            texts[i].insert(rng.randrange(40), "frumpf")
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(399, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert sum(found[i] == (i % 4 == 0) for i in range(300, 400)) >= 95
    assert found[400] == found[401] == 0


def test_rare_toxic_words_are_learned(spark):
    # Made-up texts: the rude words are invented, and each follows few different words.
    rng = random.Random(4)
    texts = [[rng.choice("abcdefgh") * rng.randint(1, 6) for _ in range(40)] for _ in range(1200)]
    for i in range(0, 1200, 4):
        for _ in range(3):
            texts[i].insert(rng.randrange(1, 40), f"frumpf{rng.randrange(40)}")
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(900)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert sum(found[i] == (i % 4 == 0) for i in range(900, 1200)) >= 285


def test_words_are_counted_after_every_different_word_of_other_texts(spark):
    texts = [(f"w{i} then w{i + 1} then", int(n > 0)) for n in (0, 0, 1000, 2000) for i in range(n, n + 1500)]
    docs = spark.createDataFrame(texts, "text string, toxic int").repartition(4)
    most = toxicity.count_contexts(docs, "text", "toxic").agg(F.max("ordinary"), F.max("toxic")).first()
    # Few of the words share a slot.
    assert 1490 <= most[0] <= 1500 and 2480 <= most[1] <= 2500


def test_surrogates_keep_layout_and_identity(spark):
    # Made-up personal data.
    mail, card, name = "ann.lee7@mail.example.com", "4111 1111 1111 1111", "Mrs Doe"
    docs = spark.createDataFrame([(1, f"{mail} and {card}"), (2, f"to {mail}, {name}"), (3, None), (4, "nothing here")], "doc_id long, text string")
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, b"key").collect()}
    new = out[1].split(" ")[0]
    assert new != mail and new in out[2] and new.endswith("@mail.example.com") and "Mrs Doe" not in out[2] and "Mrs " in out[2]
    digits = out[1].split(" and ")[1]
    assert len(digits) == len(card) and pseudonyms.check_digit(digits.replace(" ", "")[:-1]) == digits[-1]
    assert out[3] is None and out[4] == "nothing here"
    assert len({pseudonyms.permuted(f"{i:03}", b"key", "t") for i in range(1000)}) == 1000


def test_different_entities_get_different_surrogates(spark):
    # Made-up names, and all addresses of one letter at a made-up host.
    names = [f"Mr {a}{b}{c}" for a in "BDFGKLMN" for b in "aeiou" for c in "lmnrstxz"]
    mails = [f"{letter}@mail.example.com" for letter in "abcdefghijklmnopqrstuvwxyz"]
    docs = spark.createDataFrame(list(enumerate(names + mails)), "doc_id long, text string")
    new = [r.text for r in pseudonyms.pseudonymise(docs, b"key").collect()]
    assert len(set(new)) == len(names + mails) and not set(new) & set(names + mails)
    # Entities drawn again reach the texts by a join as well, whatever else the table holds.
    more = docs.unionAll(docs).union(spark.createDataFrame([(-1, None), (-2, "")], docs.schema)).withColumn("attempts", F.lit("kept"))
    joined = pseudonyms.pseudonymise(more, b"key", most_looked_up=0)
    assert joined.columns == ["doc_id", "attempts", "text", "entities"]
    want = [(i, "kept", t) for i, t in enumerate(new)] * 2 + [(-1, "kept", None), (-2, "kept", "")]
    assert sorted((tuple(r)[:3] for r in joined.collect()), key=repr) == sorted(want, key=repr)


# Made-up secrets, names and phone numbers.
@pytest.mark.parametrize(
    "text, hidden",
    [
        ('TOKEN = "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"', ["9233A8ECF7C5B09FE5949719B6B82BC439E9329B"]),
        ("id 9233a8ECF7C5B09FE5949719B6B82BC439E9329b", ["9233a8ECF7C5B09FE5949719B6B82BC439E9329b"]),
        ("Mr John Smith came. Then Smith, or John, left Smith's hat.", ["John", "Smith"] * 2 + ["Smith"]),
        ("Frau Dr. Eva von Tal-Berg und Mrs J. Poe", ["Eva", "Tal", "Berg", "J", "Poe"]),
        ("Mr Lee Mrs Kay", ["Lee", "Kay"]),
        ("call (017) 555-7713 now", ["(017) 555-7713"]),
        ("call 217-555-7713, 1 217 555 7713", ["217-555-7713", "1 217 555 7713"]),
        ("Tel. 030 12345678 / 0171-2345678", ["030 12345678", "0171-2345678"]),
        ("tél. 06 12 34 56 78, 0612345678", ["06 12 34 56 78", "0612345678"]),
        ("tel. 612 345 678", ["612 345 678"]),
        ("+1 (017) 555-7713 106.46.47.218", ["+1 (017) 555-7713", "106.46.47.218"]),
        ("Mr and Mrs Smith, Miss the bus, Sr software engineer", ["Smith"]),
        ("Dear John Smith, hi. Dear Sir, Dear Customers, Hello World. Smith", ["John", "Smith", "Smith"]),
        ("My name is Ann-Kay Lee and", ["Ann", "Kay", "Lee"]),
        ("Liebe Eva, ja", ["Eva"]),
        ("card 3782 822463 10005 or 378282246310005", ["3782 822463 10005", "378282246310005"]),
        ("ghp_" + "aB3" * 12 + " ok", ["ghp_" + "aB3" * 12]),
        ('password: hunter2! and "password":"x=y:z" the password is', ["hunter2!", "x=y:z"]),
        ("on 01-02-2024 at 12:30, 2024-01-02, 3.14159265 and 1234567", []),
    ],
)
def test_what_is_replaced(text, hidden):
    found = pseudonyms.mentions(text)
    values = [value for *_, value in found]
    assert sorted(values) == sorted(hidden) and [text[a:b] for a, b, *_ in found] == values
    for _, _, kind, value in found:
        new = pseudonyms.surrogate(kind, value, b"key")
        assert new != value and (kind == "ip" or kind.startswith("name") or len(new) == len(value) and new.isupper() == value.isupper())


def test_a_host_does_not_give_a_name_away():
    # A made-up person with a host of their own.
    new = pseudonyms.surrogate("email", "john.smith@johnsmith.example.com", b"key")
    assert "smith" not in new and "john" not in new and new.endswith(".com") and len(new) == 32


@pytest.mark.parametrize("part", ["a1", "12-", "a.", "A ", "Mr ", "0 ", "@a", "é", "Dear A", "password:", "+1 "])
def test_long_texts_take_time_in_proportion(part):
    began = time.process_time()
    pseudonyms.mentions(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 30


def test_clashes_that_stay_are_an_error(spark):
    found = spark.createDataFrame([("phone", "+1 5", "+1 5")], "kind string, value string, surrogate string")
    with pytest.raises(RuntimeError, match="clash"):
        pseudonyms.redraw(found, b"key", attempts=0)


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    sized = empty.withColumn("size", F.lit(1))
    results = [
        exact_copies.find_copies(empty),
        near_copies.near_copies(empty),
        repeats.remove_repeats(empty),
        quality.judge_documents(empty),
        sharding.shard_records(empty, [1.0, 1.0]),
        mixing.mix_sources(sized, mixing.repeating_weights(sized)),
        packing.pack(packing.tokenize(empty, *VOCABULARY)),
        languages.identify(empty, languages.learn_languages(empty)),
        toxicity.score_toxicity(empty, toxicity.learn_toxicity(empty, labels)),
        pseudonyms.pseudonymise(empty, b"key"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, folder)
        assert docs.columns == columns, name
    assert 0 < docs.count() <= 2 * before


def test_the_pipeline_loses_no_text_and_no_column(spark):
    """Invented texts, with ids and rows that repeat and no id, and columns named like the operators' own."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("aeioubdfgklmnprst", k=rng.randrange(2, 9))) for _ in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(60)]
    rows = [(i // 2 if i else None, t, "aa", "s", 7.5, "x", 3, 2) for i, t in enumerate(texts)]
    rows += rows[:20] + [(1, t, *r) for (_, t, *r) in rows[30:40]]
    names = "doc_id long, text string, lang string, source string, target double, taken string, source_size int, size int"
    docs = spark.createDataFrame(rows, names).repartition(4)
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, "")
        found = docs.collect()
        assert docs.columns == names.replace(",", "").split()[::2] and {tuple(r)[4:] for r in found} == {(7.5, "x", 3, 2)}, name
        assert {r.text for r in found} == set(texts) and {r.text for r in found if r.doc_id is None} <= {texts[0]}, name
        assert len(found) == (len(rows) if name == "language id" else len(texts)), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.where("piece = 0").count() == len(texts)
