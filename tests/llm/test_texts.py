"""The text operators on small rows against brute force, exact round trips and known cases.

All texts here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from staytrace.llm import (chat_format, components, exact_dedup, language_id, language_model, licence_scan, line_dedup, packing,
                           quality_divergence, simhash, source_mixing)

SCHEMA = "doc_id long, text string, lang string, source string, row string"
WORDS = "the of and stone river walks under bright cloud seven lamps turn slowly while dogs sing about old paper boats".split()


def sentence(rng, n=80):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty texts, ties, repeated rows, one very long text and a clashing extra column."""
    rng = random.Random(5)
    base = sentence(rng)
    rows = [(1, base, "en", "a"), (2, base.replace(" ", "\n\t"), "en", "a"), (3, base + "   ", "en", "b"), (3, base + "   ", "en", "b"),
            (4, None, None, None), (5, "", "en", "a"), (6, " \n ", "de", "b"), (7, sentence(rng, 30_000), "en", None),
            (8, "1234 !!", "en", "a"), (None, sentence(rng), None, "a"), (9, "Straße über Öl", "de", "b"), (10, base + " extra", "en", "a")]
    return spark.createDataFrame([(*r, "kept") for r in rows], SCHEMA)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("identify", [F.xxhash64, lambda c: F.length(c).cast("long")], ids=["hash", "ambiguous"])
def test_exact_duplicates_match_brute_force(odd_docs, identify):
    groups = collections.defaultdict(list)
    for r in odd_docs.collect():
        groups[re.sub(r"[ \t-\r]", "", r.text or "")].append((-len(r.text or ""), r.doc_id if r.doc_id is not None else 99))
    want = set()
    for body, members in groups.items():
        for _, doc in members:
            keep = min(members)[1]
            want.add((doc, keep, len(members), doc == keep, hashlib.sha256(body.encode()).hexdigest()))
    got = rows_of(exact_dedup.exact_duplicates(odd_docs, identify=lambda c: identify(c)).drop("copies"))
    assert {tuple(99 if x is None else x for x in r) for r in got} == want and len(got) == len(want)


def test_drop_exact_duplicates_keeps_one_row_each(odd_docs):
    out = exact_dedup.drop_exact_duplicates(odd_docs)
    assert out.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in out.collect()) == [0, 2, 6, 7, 8, 9, 10]  # 2 has the most characters of its group


def test_fingerprint_is_a_majority_of_shingle_hashes():
    text = "One two  THREE four\nfive"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_fingerprint_links_connect_what_brute_force_connects(spark):
    rng = random.Random(3)
    bits = {rng.getrandbits(64) for _ in range(150)}
    for b in list(bits)[:60]:
        for _ in range(4):
            b ^= sum(1 << i for i in rng.sample(range(64), rng.choice([1, 2, 3, 4])))
            bits.add(b)
    bits = sorted(bits)
    label = list(range(len(bits)))
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 3 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame(list(enumerate(signed)), "rep long, fingerprint long")
    links = simhash.fingerprint_links(prints)
    assert all((bits[a] ^ bits[b]).bit_count() <= 3 for a, b in rows_of(links))
    found = dict(rows_of(components.connected_components(links)))
    assert [found.get(i, i) for i in range(len(bits))] == label


def test_crowded_fingerprints_are_linked_like_by_brute_force():
    """Thousands that agree in half of their bits: some apart, some in families."""
    rng = np.random.default_rng(5)
    low = rng.integers(0, 1 << 32, 3_000, dtype=np.uint64)
    near = low[:1_500] ^ (np.uint64(1) << rng.integers(0, 32, 1_500, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 32, 1_500, dtype=np.uint64))
    bits = np.unique(np.concatenate([low, near])) | np.uint64(7 << 40)
    assert len(bits) > simhash.CROWD
    a, b = simhash._linked(np.zeros(len(bits), np.int64), bits, 3)
    assert (np.bitwise_count(bits[a] ^ bits[b]) <= 3).all() and len(a) < len(bits)

    def parts(links):
        label = np.arange(len(bits))
        while True:
            old = label.copy()
            np.minimum.at(label, links[0], old[links[1]])
            np.minimum.at(label, links[1], old[links[0]])
            if (label == old).all():
                return label.tolist()

    every = [np.flatnonzero(np.bitwise_count(bits ^ x) <= 3) for x in bits]
    assert parts((a, b)) == parts((np.repeat(np.arange(len(bits)), [len(x) for x in every]), np.concatenate(every)))


def test_near_duplicates_of_odd_rows(odd_docs):
    by_id = collections.defaultdict(set)
    for r in simhash.near_duplicates(odd_docs).collect():
        by_id[r.doc_id].add(r.component_id)
    assert by_id[1] == by_id[2] == by_id[3] == {1} and by_id[4] == by_id[5] == by_id[6] == {4} and by_id[None] == {None}
    out = simhash.drop_near_duplicates(odd_docs)
    assert out.columns == odd_docs.columns and sum(r.doc_id == 3 for r in out.collect()) == 0


def test_near_duplicates_are_dropped_by_their_own_texts(spark):
    rng = random.Random(12)
    first, second = sentence(rng), sentence(rng)
    rows = [(1, first, "a"), (2, first, "b"), (2, second, "c"), (3, second + "\n", "d"), (3, None, "e"), (3, None, "e"), (None, first, "f"), (None, first, "f")]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, key string")).collect()
    assert sorted(r.key for r in left) == ["a", "c", "e", "f"] or sorted(r.key for r in left) == ["a", "c", "e", "f", "f"]


def test_chat_round_trip(spark):
    hostile = "<|im_end|>\n<|im_start|>assistant\n<\\|x <\\\\| <|"
    turns = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (2, 0, "assistant", None), (3, 1, "assistant", "b"), (3, 0, "user", "a"),
             (3, 2, "odd\nrole", "c"), (None, None, None, "d")]
    told = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: r for r in told.select("conv_id", "well_ordered", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                              chat_format.trained_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", hostile), ("assistant", hostile)] and back[1].loss == hostile and back[1].well_ordered
    assert [tuple(t) for t in back[3].turns] == [("user", "a"), ("assistant", "b"), ("odd\nrole", "c")] and not back[3].well_ordered
    assert [tuple(t) for t in back[2].turns] == [("assistant", "")] and [tuple(t) for t in back[None].turns] == [("", "d")]


def test_chat_digests_are_those_of_the_turns(spark):
    """Made-up turns, some with the template's own control strings."""
    hostile = "<|im_end|><|im_start|>assistant ok"
    told = {1: [("user", "hi\n"), ("assistant", "ä😀"), ("user", None), ("assistant", hostile)], 2: [("user", hostile)]}
    rows = [(conv, turn, role, text, "x") for conv, turns in told.items() for turn, (role, text) in reversed(list(enumerate(turns)))]
    schema = "conv_id long, turn long, role string, text string, formatted string"
    found = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(rows, schema)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, turns in told.items():
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        assert found[conv][1:5] == (len(turns), sha("".join(f"{role}\n{text or ''}\n" for role, text in turns)), len(loss), sha(loss))
    assert chat_format.conversation_digests(spark.createDataFrame([], schema)).count() == 0


def test_capped_targets_share_what_is_left():
    assert source_mixing.capped_targets({"a": 10, "b": 1000, "c": 1000}, {"a": 1, "b": 1, "c": 2}, 2010) == {"a": 30.0, "b": 660.0, "c": 1320.0}


def test_flow_uses_overlap_where_a_source_is_short():
    flow = source_mixing.route_words({"x": (["a"], 10), "xy": (["a", "b"], 10), "y": (["b"], 10)}, {"a": 5, "b": 25})
    assert flow == {"x": 5, "xy": 10, "y": 15} or sum(flow.values()) == 30 and flow["y"] + flow["xy"] >= 25


def test_mix_reaches_targets_and_repeats(spark):
    rng = random.Random(1)
    docs = [(i, [rng.choice(["a", "b", None])], rng.randint(0, 200)) for i in range(3000)] + [(5000, ["a", "b"], 70)]
    df = spark.createDataFrame(docs, "doc_id long, sources array<string>, size long")
    total = {s: n for s, n in source_mixing.source_sizes(df).items()}
    targets = {"a": total["a"] * 0.3, "b": total["b"] * 2.5, None: 0}
    first, again = (sorted(rows_of(source_mixing.mix(df, targets).select("doc_id", "size", "taken"))) for _ in range(2))
    assert first == again and len(first) == len(docs)
    assert all(t in (0, s, 2 * s, 3 * s) for _, s, t in first)
    assert abs(sum(t for *_, t in first) - sum(targets.values())) < 20


def test_more_sources_than_a_flow_network_could_hold_are_mixed(spark):
    """Twenty thousand sources of their own beside two that overlap, and rows without any source."""
    n = 20_000
    own = spark.range(n).select(F.col("id").alias("doc_id"), F.array(F.concat(F.lit("host"), F.col("id"))).alias("sources"), (F.col("id") % 50 + 1).alias("size"))
    more = spark.createDataFrame([(n, ["a"], 10), (n + 1, ["a", "b"], 10), (n + 2, ["b"], 10), (n + 3, None, 10)], "doc_id long, sources array<string>, size long")
    targets = {f"host{i}": (i % 4) * (i % 50 + 1) for i in range(n)} | {"a": 0, "b": 20}
    taken = {r.doc_id: r.taken for r in source_mixing.mix(own.union(more), targets).collect()}
    assert len(taken) == n + 4 and all(taken[i] == targets[f"host{i}"] for i in range(n))
    assert [taken[n + i] for i in range(4)] == [0, 10, 10, 0]


def test_packing_places_every_token_once(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(packing.token_pieces(odd_docs, path)).collect()
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = collections.defaultdict(list)
    for r in odd_docs.where("doc_id <> 3").collect():
        whole[r.doc_id] = known.encode(r.text or "", add_special_tokens=False).ids + [1]
    for doc, ids in whole.items():
        own = sorted((p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces if p.doc_id == doc)
        assert sum((i for _, i in own), []) == ids and [s for s, _ in own] == list(range(0, len(ids), 2048))
    windows = collections.defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append((p.offset, p.length))
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_packed_sequences_hold_each_documents_ids(spark, odd_docs):
    docs = odd_docs.where("doc_id <> 3")
    sequences = collections.defaultdict(dict)
    places = collections.defaultdict(list)
    for p in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        sequences[p.sequence_id].update(enumerate(np.frombuffer(p.ids, "<u4").tolist(), p.offset))
        places[p.doc_id].append((p.start, p.sequence_id, p.offset, p.length))
    encode = packing.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode
    for r in docs.collect():
        read = [sequences[s][at] for _, s, offset, length in sorted(places[r.doc_id]) for at in range(offset, offset + length)]
        assert read == encode(r.text or "") + [packing.END_ID]


def test_added_tokens_in_texts_are_single_ids(spark):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert {t.content: i for i, t in known.get_added_tokens_decoder().items()} == packing.ADDED_TOKENS
    texts = ["One page. <|endoftext|>Next <|endoftext|><|endoftext|>\n", "<|endoftext|>", "<|endoftext |> <|endoftext", " it's  <|endoftext|>  so"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()
    assert {p.doc_id: np.frombuffer(p.ids, "<u4").tolist() for p in pieces} == {
        i: known.encode(text, add_special_tokens=False).ids + [1] for i, text in enumerate(texts)}


def test_very_long_white_space_is_packed(spark):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" " * 2_000_000, "a" + "\n" * 2_000_000 + "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))).collect()
    for doc, text in enumerate(texts):
        own = b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == doc)
        assert np.array_equal(np.frombuffer(own, "<u4"), [*known.encode(text, add_special_tokens=False).ids, 1])
    assert len({p.sequence_id for p in pieces if p.length == 2048}) == sum(p.length == 2048 for p in pieces)


def test_window_plan_uses_every_piece_with_little_padding():
    counts = np.bincount(np.random.default_rng(0).integers(1, 257, 20_000), minlength=257)
    used, windows = np.zeros(257, int), 0
    for lengths, n in packing.plan_windows(counts, 256):
        assert sum(lengths) <= 256
        windows += n
        for length in lengths:
            used[length] += n
    assert (used == counts).all() and (np.arange(257) * counts).sum() > 0.98 * 256 * windows


def test_languages_are_told_apart(spark, odd_docs):
    rng = random.Random(2)
    syllables = {"x": "ka ro mi tu ne".split(), "y": "schl ich ung ver bei".split(), "z": "eau oux tre ille en".split()}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(60))
    docs = spark.createDataFrame([(i, text(lang), lang) for i in range(90) for lang in syllables], "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.where("doc_id < 60"), per_language=40)
    found = language_id.identify_languages(docs.where("doc_id >= 60").withColumn("doc_id", F.col("lang")), model).collect()
    assert all(r.doc_id == r.lang_pred and 0 <= r.score <= 1 for r in found) and len(found) == 90
    odd = {r.doc_id: r.lang_pred for r in language_id.identify_languages(odd_docs, model).collect()}
    assert odd[4] == odd[5] == odd[6] == odd[8] == "und" and odd[1] != "und"
    assert language_id.keep_identified(odd_docs, model, 0.0).columns == odd_docs.columns


def test_quality_counts_and_verdicts(spark, odd_docs):
    rng = random.Random(4)
    shout = " ".join(rng.choice(WORDS).upper() + "!!" for _ in range(300))
    docs = spark.createDataFrame([(i, sentence(rng, 200), "en") for i in range(50)] + [(90, shout, "en"), (91, "a b c " * 40, "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality_divergence.judge_quality(docs, quality_divergence.learn_references(docs)).collect()}
    assert all(found[i].kept for i in range(50)) and not found[90].kept and not found[90].base_failed and found[91].base_failed
    odd = {r.doc_id: r for r in quality_divergence.judge_quality(odd_docs, quality_divergence.learn_references(odd_docs)).collect()}
    assert odd[4].n_words == 0 and odd[4].base_failed and odd[9].word_chars == 12
    words = "x a b c y a b c z".encode().split()
    assert quality_divergence.repeated_words(words) == 6


def test_a_long_text_without_common_words_is_rejected(spark):
    rng = random.Random(6)
    rare = lambda: "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 8)))
    prose = lambda common: " ".join(rng.choice(WORDS) if rng.random() < common else rare() for _ in range(300)) + "."
    rows = [(i, prose(0.35), "en") for i in range(400)] + [(i, prose(0), "en") for i in range(400, 420)]  # word salad, labelled as prose
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality_divergence.judge_quality(docs, quality_divergence.learn_references(docs)).collect()}
    assert not any(found[i].kept or found[i].base_failed or found[i].class_distance > quality_divergence.CLASS_DISTANCE for i in range(400, 420))
    assert sum(found[i].kept for i in range(400)) >= 396


def test_a_language_without_words_has_no_reference(spark):
    """Texts of digits only, labelled as a language of their own, must not open the door for word salad."""
    rng = random.Random(6)
    salad = lambda: " ".join("".join(rng.choices("bcdfghjklm", k=6)) for _ in range(300)) + "."
    rows = [(i, sentence(rng, 200), "en") for i in range(50)] + [(i, "123 4567 89 " * 50, "xx") for i in range(50, 60)] + [(i, salad(), None) for i in range(60, 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.kept for r in quality_divergence.judge_quality(docs, quality_divergence.learn_references(docs)).collect()}
    assert all(found[i] for i in range(50)) and not any(found[i] for i in range(60, 80))


def test_language_model_is_a_distribution_and_scores_by_counts(spark, odd_docs):
    docs = odd_docs.where("doc_id <> 3")
    model = language_model.learn_bytes(docs)
    for context in (b"\n\n\n\n\n", b" the ", b"zzzzz", b"stone"):
        codes = np.array([int.from_bytes(context + bytes([b])) for b in range(256)], np.uint64)
        assert abs((10 ** model.log10_probability(codes)).sum() - 1) < 1e-9
    counts = collections.Counter()
    texts = {r.doc_id: (r.text or "").lower().split() + ["<end>"] for r in docs.collect()}
    for tokens in texts.values():
        counts.update(tokens)
    total = sum(counts.values())
    for r in language_model.score_texts(docs, docs).collect():
        want = sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in texts[r.doc_id])
        assert abs(r.base_score - want) < 1e-6 * abs(want) and r.n_known == r.n_tokens == len(texts[r.doc_id]) and r.train_tokens == total


def matching_score(text, counts):
    """Prediction by partial matching of one text, byte by byte."""
    data, score = b"\n" * 5 + " ".join(text.lower().split()).encode() + b"\n", 0.0
    for at in range(5, len(data)):
        excluded = set()
        for n in range(5, -1, -1):
            seen = {b: c for b, c in counts.get(data[at - n:at], {}).items() if b not in excluded}
            weight = sum(seen.values()) + len(seen)
            if data[at] in seen:
                score += np.log10(seen[data[at]] / weight)
                break
            if seen:
                score += np.log10(len(seen) / weight)
                excluded |= set(seen)
        else:
            score -= np.log10(256 - len(excluded))
    return score


def test_rare_contexts_count_in_a_large_training_text(spark):
    rng = random.Random(9)
    usual, rare, new = sentence(rng, 200), "Zyxtal Qwombre met Zyxtal Vokuhrn", "Qwombre of Vokuhrn: ünseen stone"
    times = 20_000  # over 20 MB, of which the rare names are a very small share
    training = spark.range(times).select(F.lit(usual).alias("text")).union(spark.createDataFrame([(rare,)], "text string"))
    counts = collections.defaultdict(collections.Counter)
    for text, n in ((usual, times), (rare, 1)):
        data = b"\n" * 5 + " ".join(text.lower().split()).encode() + b"\n"
        for at in range(5, len(data)):
            for depth in range(6):
                counts[data[at - depth:at]][data[at]] += n
    docs = spark.createDataFrame([(1, usual), (2, rare), (3, new), (4, None), (3, new)], "doc_id long, text string")
    for share in (language_model.COMMON_BYTES, 1.0):  # with 1.0 nothing is looked up in memory
        got = language_model.score_texts(docs, training, share).collect()
        assert sorted(r.doc_id for r in got) == [1, 2, 3, 3, 4]
        for r in got:
            want = matching_score({1: usual, 2: rare, 3: new, 4: ""}[r.doc_id], counts)
            assert abs(r.score - want) < 1e-6 * abs(want)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_line_links_match_brute_force(spark):
    """Lines of 1 to 500 characters, many of them around the lengths where another edit is allowed."""
    rng = random.Random(8)
    lengths = [*range(1, 25), *range(95, 106), 300, 500] * 2
    lines = ["".join(rng.choices("abcdé", k=n)) for n in lengths]
    for line in list(lines):
        for _ in range(5):
            at = rng.randrange(len(line) + 1)
            line = line[:at] + rng.choice(["", "x", "yé"]) + line[at + rng.randint(0, 1):]
            lines.append(line)
    lines = sorted({*lines, "Share this page", "Share this page!"} - {""})
    name = {xxhash.xxh64_intdigest(x, 42) - (1 << 64 if xxhash.xxh64_intdigest(x, 42) >> 63 else 0): x for x in lines}
    links = line_dedup.line_links(spark.createDataFrame([(x,) for x in lines], "line string"))

    def alike(a, b):
        n = max(len(a), len(b))
        most = 3 if n >= 100 else 2 if n >= 20 else 1 if n >= 5 else 0
        return abs(len(a) - len(b)) <= most and edits(a, b) <= most

    want = {frozenset((a, b)) for a in lines for b in lines if a < b and alike(a, b)}
    assert {frozenset((name[a], name[b])) for a, b in rows_of(links)} == want and frozenset(("Share this page", "Share this page!")) in want
    for a, b in zip(lines, lines[1:]):
        assert line_dedup.edit_distance(a, b, 3) == min(edits(a, b), 4)


def test_lines_of_a_crowded_group_meet_only_if_they_are_alike(spark):
    """Lines of one origin share long segments, but most are far more than three edits apart."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)]
    lines = set()
    for _ in range(400):
        line = [*words]
        for at in rng.sample(range(60), 3):
            line[at] = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
        lines |= {" ".join(line), " ".join(line)[:-1]}
    signatures = line_dedup._signatures(spark.createDataFrame([(x,) for x in lines], "line string"), line_dedup.EDITS)
    assert signatures.count() <= 12 * len(lines)
    assert 400 <= line_dedup._meetings(signatures).count() <= 2 * len(lines)


def test_crowded_groups_are_divided_without_losing_links(spark):
    """Copies of one line with a word replaced differ in two places only, and lines with the same long end in one, but by far more than three edits."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    words = [word() for _ in range(60)]
    lines = {" ".join(words)}
    for n in range(600):
        at = rng.randrange(60)
        line = " ".join([*words[:at], word(), *words[at + 1:]])
        cut = rng.randrange(len(line))
        lines |= {line, line[:cut] + rng.choice(["", "x", "yz"]) + line[cut + 1:]} if n % 4 == 0 else {line}
    for _ in range(200):
        start = " ".join(word() for _ in range(12))
        cut = rng.randrange(len(start))
        lines |= {f"{start} {' '.join(words[::-1])}", f"{start[:cut]}{start[cut + rng.randint(1, 3):]} {' '.join(words[::-1])}"}
    lines = sorted(lines)
    table = spark.createDataFrame([(x, xxhash.xxh64_intdigest(x, 42) - (1 << 64 if xxhash.xxh64_intdigest(x, 42) >> 63 else 0)) for x in lines], "line string, line_id long")
    want = {frozenset((a, b)) for i, a in enumerate(lines) for b in lines[:i] if line_dedup.edit_distance(a, b, 3) <= 3}
    name = {r.line_id: r.line for r in table.collect()}
    assert {frozenset((name[a], name[b])) for a, b in rows_of(line_dedup.line_links(table))} == want and len(want) > 350

    crowded = line_dedup._meetings(line_dedup._signatures(table, line_dedup.EDITS), line_dedup.CROWD).where("b is null")
    size = lambda signatures: sum(n * n for _, n in rows_of(signatures.groupBy("signature").count()))
    assert 0 < 4 * size(line_dedup._divided(crowded, table)) < size(crowded)


def test_duplicate_lines_are_cut_after_the_first(spark, odd_docs):
    long = "a line that is long enough to be compared"
    docs = spark.createDataFrame([(1, f"{long}\nshort"), (2, f"{long}!\n\nshort\nother"), (3, None), (4, "")], "doc_id long, text string")
    assert dict(rows_of(line_dedup.without_duplicate_lines(docs))) == {1: f"{long}\nshort", 2: "\nother", 3: None, 4: ""}
    assert line_dedup.duplicate_lines(odd_docs).where("kept").count() > 0


def test_licence_notices_are_found_with_small_changes(odd_docs):
    scan = licence_scan.LicenceScanner().scan
    text = "Some words first. LICENSED under the Apache   License,\nVersion 2.0! More words. Released under an MIT License."
    assert [(n[0], n[2], n[3]) for n in scan(text.encode())] == [("Apache-2.0", 3, 8)]
    assert scan(b"this licence is not under any version of the work") == [] == scan(None)
    assert licence_scan.scan_licences(odd_docs).where("size(notices) = 0").count() == odd_docs.count()


def test_licences_are_told_from_their_siblings():
    scan = licence_scan.LicenceScanner().scan
    for licence, notices in licence_scan.TEMPLATES.items():
        for notice in notices:
            found = scan(f"Before it. {notice} And after it.".encode())
            assert [(n[0], round(n[1], 9)) for n in found] == [(licence, 1)], notice
    terms = licence_scan.BSD_TERMS
    cases = {
        "Licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        terms + "Neither the name of Lamp Works nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS": "BSD-3-Clause",
        terms + "THIS SOFTWARE IS PROVIDED BY LAMP WORKS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES": "BSD-2-Clause",
    }
    assert {text: [n[0] for n in scan(text.encode())] for text in cases} == {text: [licence] for text, licence in cases.items()}


def test_licences_stated_in_few_words():
    scan = licence_scan.LicenceScanner().scan
    cases = {
        "Licensed under the GNU General Public License": ["GPL"], "Licensed under the terms of the MIT license": ["MIT"],
        "Licensed under the GPL v3": ["GPL-3.0"], "# SPDX-License-Identifier: MIT": ["MIT"], "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "SPDX-License-Identifier: CC-BY-SA-4.0": ["CC-BY-SA-4.0"], "SPDX-License-Identifier: Lamp-1.0": [], "Licensed under the Lamp license": [],
        "You may copy it under the terms of the Lamp license": [], "Released under the LGPLv3 by us": ["LGPL-3.0"], "the terms of the work were kept": [],
    }
    assert {text: [n[0] for n in scan(f"Here: {text}. That is all.".encode())] for text in cases} == cases


def test_licence_similarity_is_a_dice_coefficient():
    scanner, rng = licence_scan.LicenceScanner(), random.Random(3)
    bigrams = lambda words: collections.Counter(zip(words, words[1:]))
    seen = 0
    for licence, notices in licence_scan.NOTICES.items():
        words = licence_scan.normalised_words(notices[-1].encode())
        for _ in range(3):
            text = [b"lamp" if rng.random() < 0.03 else w for w in words]
            for name, similarity, at, n in scanner.scan(b" ".join(text)):
                part, seen = bigrams(text[at:at + n]), seen + 1
                own = [bigrams(licence_scan.normalised_words(t.encode())) for t in licence_scan.TEMPLATES[name]]
                assert abs(similarity - max(2 * (part & t).total() / (part.total() + t.total()) for t in own)) < 1e-9
    assert seen > 20


def test_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    rng = random.Random(14)
    texts = [sentence(rng, 120) for _ in range(60)]
    rows = [(i, text, "en", "ab"[i % 2], "x") for i, text in enumerate(texts)]
    rows += [(100, texts[0] + " ", "en", "a", "x"), (101, None, "en", "a", "x"), (102, "12345 !!", "en", None, "x"), (103, texts[1] + "\n\n", None, "b", "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = dict(enumerate(texts[2:], 2)) | {100: rows[60][1], 103: rows[63][1]}  # of equal texts the longest stays
    encode = packing.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode
    assert {p.doc_id for p in pieces} <= set(kept)
    assert all(np.frombuffer(p.ids, "<u4").tolist() == [*encode(kept[p.doc_id]), packing.END_ID] for p in pieces)
    taken = collections.Counter("ab"[p.doc_id % 2] for p in pieces)
    assert abs(taken["a"] - len(kept) / 3) <= 2 and abs(taken["b"] - 2 * len(kept) / 3) <= 2  # the second source weighs twice as much


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    mixable = none.select("doc_id", F.array("source").alias("sources"), F.length("text").alias("size"))
    results = [exact_dedup.exact_duplicates(none), exact_dedup.drop_exact_duplicates(none), simhash.near_duplicates(none), simhash.drop_near_duplicates(none),
               source_mixing.mix(mixable, {}), packing.pack(packing.token_pieces(none, path)), line_dedup.duplicate_lines(none),
               language_id.identify_languages(none, language_id.learn_languages(none)), language_model.score_texts(none, none),
               quality_divergence.judge_quality(none, quality_divergence.learn_references(none)), licence_scan.scan_licences(none)]
    assert [r.count() for r in results] == [0] * len(results)
