"""Corpus operators against brute force, public tokenizers and round trips, on small made-up rows with odd ones among them."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from jobsift.llm import (chat_format, decontamination, fingerprints, language_id, line_dedup, piece_encoding,
                         repeat_removal, token_counts, toxicity)

SCHEMA = "doc_id bigint, text string, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: random words, exact and near copies, shared lines, a long one, nulls and repeated rows."""
    r = random.Random(5)
    vocabulary = ["".join(r.choice("abdeilnorstué") for _ in range(r.randint(2, 8))) for _ in range(300)]

    def line(n):
        return " ".join(r.choice(vocabulary) for _ in range(n)).capitalize() + "."

    shared = line(12)
    texts = [line(40) + "\n" + line(60) for _ in range(20)]
    texts += [t + "\n  " + shared.upper() + "\t" for t in texts[:8]] + texts[:3]
    words = texts[4].split(" ")
    texts += [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in range(5, 60, 9)]
    texts += [line(4000), "ab" * 700, "", None, "one", " \n\n ", "12 34 !", "é" * 450]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[1], None)], SCHEMA).repartition(3).cache()


def by_id(frame, *columns):
    return {r[0]: tuple(r)[1:] for r in frame.where("doc_id is not null").select("doc_id", *columns).collect()}


def known(docs):
    return {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}


def test_repeated_lines(docs):
    texts = known(docs)
    holders = defaultdict(set)
    for i, t in texts.items():
        for x in t.split("\n"):
            holders[re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", x).replace("É", "\0").lower().replace("\0", "É")].add(i)
    got = by_id(line_dedup.drop_repeated_lines(docs), "text", "n_lines", "n_dropped")
    for i, t in texts.items():
        lines = t.split("\n")
        kept = [x for x in lines if not (len(k := x.strip(" \t\n\x0b\f\r").replace("É", "\0").lower().replace("\0", "É")) >= 40
                                         and len(holders[k]) >= 5 and max(holders[k]) != i)]
        assert got[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_columns_of_any_name_stay(spark):
    """Made-up rows whose further columns have names that the operators use inside."""
    names = ["_keep", "doc", "spans", "others", "row_key", "kept"]
    rows = [(i, "the same long line in every single document here\n" + str(i), *[f"{n}{i}" for n in names]) for i in range(6)]
    table = spark.createDataFrame(rows, ["doc_id", "text", *names])
    lines = line_dedup.drop_repeated_lines(table)
    assert lines.columns == [*table.columns, "n_lines", "n_dropped"]
    assert sorted(tuple(r)[2:] for r in lines.collect()) == [(*r[2:], 2, int(r[0] < 5)) for r in rows]
    removed = repeat_removal.remove_repeats(table)  # its own ``kept`` takes the place of the column
    assert removed.columns == ["doc_id", "text", *names[:-1], "n_bytes", "n_removed", "n_spans", "kept"]
    assert sorted(tuple(r)[2:7] for r in removed.collect()) == [r[2:7] for r in rows]


def brute_components(texts, size, percent):
    sets = {}
    for i, t in texts.items():
        w = t.replace("É", "\0").lower().replace("\0", "É").split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        before = dict(label)
        for a in sets:
            for b in sets:
                if a < b and label[a] != label[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_repeats_are_removed(docs):
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    starts = Counter(r.text.encode()[k:k + 400] for r in rows for k in range(len(r.text.encode()) - 399))
    got = by_id(repeat_removal.remove_repeats(docs), "kept", "n_removed")
    for r in rows:
        if r.doc_id is None:
            continue
        data = r.text.encode()
        gone = {j for k in range(len(data) - 399) if starts[data[k:k + 400]] > 1 for j in range(k, k + 400)}
        assert (bytes(got[r.doc_id][0]), got[r.doc_id][1]) == (bytes(b for j, b in enumerate(data) if j not in gone), len(gone))


def test_benchmark_passages(spark, docs):
    texts = known(docs)
    items = [(7, " ".join(texts[2].split()[3:18])), (8, "one"), (9, None), (10, "never seen words"), (11, texts[2])]
    windows = defaultdict(set)
    for item, t in items:
        w = [x.decode() for x in decontamination.words((t or "").encode())]
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(item))
    got = by_id(decontamination.find_passages(docs, spark.createDataFrame(items, "item_id int, text string")), "hit_spans", "hit_items")
    for i, t in texts.items():
        w = [x.decode() for x in decontamination.words(t.encode())]
        hits, found = set(), set()
        for phrase, ids in windows.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k:k + len(phrase)]) == phrase:
                    hits.update(range(k, k + len(phrase)))
                    found |= ids
        spans = got[i][0]
        assert {k for a, b in zip(spans[::2], spans[1::2]) for k in range(a, b)} == hits and got[i][1] == sorted(found)


def test_pieces_equal_the_libraries():
    vocabulary = piece_encoding.Vocabulary(piece_encoding.model_path())
    encoder, counter = piece_encoding.Encoder(vocabulary), token_counts.Counter(vocabulary.scores)
    library = sentencepiece.SentencePieceProcessor(model_file=piece_encoding.model_path())
    scored = [("<unk>", 0.0)] + [(f"<0x{i:02X}>", -5e9) for i in range(256)] + list(vocabulary.scores.items())
    unigram = Tokenizer(models.Unigram(scored, unk_id=0, byte_fallback=True))
    unigram.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    r = random.Random(3)
    parts = ["a", "e", "th", "in", " ", "  ", "\n", "é", "😀", "▁", "1", ".", "!!", "the", "\t", "漢", "</s>", " " * 17, "ing", "er"]
    for _ in range(1500):
        text = "".join(r.choice(parts) for _ in range(r.randint(1, 40)))
        ids = [i for c in piece_encoding.CHUNKS.findall("▁" + text.replace(" ", "▁")) for i in encoder[c]]
        assert ids == library.encode(text)
        n = sum(counter[w] for w in token_counts.WORDS.findall(("" if text[0] in " ▁" else "▁") + text.replace(" ", "▁")))
        assert n == len(unigram.encode(text).ids), text


def test_encoding_round_trip(docs):
    path = piece_encoding.model_path()
    assert by_id(piece_encoding.decode_ids(piece_encoding.encode_texts(docs, path), path), "decoded") == {i: (t,) for i, t in known(docs).items()}


def test_best_branch_of_a_reply_tree(spark):
    # A made-up thread: 1 <- 2 <- 4 and 1 <- 3 <- 5, and a ring (8, 9) without a root.
    said = r"</s>[INST] a <\| b <|end|> [/INST]"
    rows = [(1, 1, None, 0.0, "user", said), (1, 2, 1, 1.0, "assistant", "low"), (1, 3, 1, 2.0, "assistant", said), (1, 4, 2, None, "user", "x"),
            (1, 5, 3, 0.5, None, None), (1, 8, 9, 9.0, "user", "ring"), (1, 9, 8, 9.0, "user", "ring")]
    messages = spark.createDataFrame(rows, "conv_id int, message_id int, parent_id int, score double, role string, text string")
    out = chat_format.format_replies(messages).withColumn("turns", chat_format.read_turns(F.col("formatted"))).collect()
    assert [(r.leaf_id, [tuple(t) for t in r.turns]) for r in out] == [(5, [("user", said), ("assistant", said), ("", "")])]
    (start, size), = out[0].loss_spans
    assert "</s>" not in out[0].formatted and out[0].formatted[start:start + size].replace("\\", "") == said.replace("\\", "")


def test_fingerprints(spark):
    rows = [("the quick fox of the old town", "The quick fox, of the old town!"), (None, ""), ("the of", "a tale of two towns")]
    got = spark.createDataFrame(rows, "a string, b string").select(
        fingerprints.likeness(fingerprints.signatures(F.col("a")), fingerprints.signatures(F.col("b")))).collect()
    assert [r[0] for r in got] == [1.0, 1.0, 0.0]


def test_fingerprints_cover_texts_without_common_words(spark):
    r = random.Random(4)
    words = ["".join(r.choice("bdfgklmprtvz") + r.choice("aiou") for _ in range(3)) for _ in range(400)]
    listed = " ".join(words[:120])
    prose = " ".join(f"the {w} of" for w in words[200:215])
    rows = [(listed, " ".join(words[:2] + words[200:320])), (listed, " ".join(words[:90]) + " " + prose), ("red fox jumps", "red fox sleeps")]
    other, edited, short = [x[0] for x in spark.createDataFrame(rows, "a string, b string").select(
        fingerprints.likeness(fingerprints.signatures(F.col("a")), fingerprints.signatures(F.col("b")))).collect()]
    assert other < 0.1 and edited > 0.4 and short < 1


@pytest.mark.parametrize("percent", [50, 80])
def test_near_copies_are_found_wherever_they_are(spark, percent):
    """Against brute force over made-up signature sets: copies of all degrees, common signatures, equal sets, and odd doc_ids."""
    r = random.Random(6)
    sets = []
    for _ in range(60):
        base = r.sample(range(100_000), r.randint(1, 60)) + r.sample(range(12), 5)
        for _ in range(r.choice([1, 1, 2, 9])):
            sets.append(sorted({x if r.random() > 0.1 else r.randrange(100_000) for x in base}))
    sets += sets[:5]
    r.shuffle(sets)
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len({*a} & {*b}) >= percent * len({*a} | {*b}) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(sets)), "doc_id bigint, signatures array<int>")
    assert {x.doc_id: x.class_id for x in fingerprints.near_copies(docs, percent).collect()} == dict(enumerate(label))
    odd = spark.createDataFrame([(None, [1]), (3, [2]), (3, [5]), (None, [5]), (9, [5])], docs.schema)
    assert sorted(map(str, map(tuple, fingerprints.near_copies(odd, percent).collect()))) == ["(3, 3)", "(3, 3)", "(9, 3)", "(None, 3)", "(None, None)"]


def test_large_groups_of_near_copies_need_few_comparisons(spark, monkeypatch):
    """Made-up sets that all vary one: half are alike by 80 % and half just miss it, so neither a class nor a lack of links saves comparisons."""
    r = random.Random(8)
    base = r.sample(range(100_000), 100)
    sets = [sorted({*base} - {*r.sample(part, edits)} | {*r.sample(range(100_000, 2**31), edits)}) for part, edits in [(base[:20], 3), (base[20:], 11)] * 150]
    compared = []
    similar = fingerprints._similar
    monkeypatch.setattr(fingerprints, "_similar", lambda pairs, *others: compared.append(pairs.count()) or similar(pairs, *others))
    docs = spark.createDataFrame(list(enumerate(sets)), "doc_id bigint, signatures array<int>")
    found = {x.doc_id: x.class_id for x in fingerprints.near_copies(docs).collect()}
    assert found == {i: i if i % 2 else 0 for i in range(300)}
    assert sum(compared) <= 3 * len(sets)


def test_languages_of_held_out_texts(spark):
    r = random.Random(2)
    common = {"aa": "the of and with this from that have".split(), "bb": "der die und nicht mit eine für über".split()}
    rows = [(i, " ".join(r.choice(common[lang]) for _ in range(30)), lang) for i in range(400) for lang in common]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.fit(docs.where("doc_id < 300"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !", None), (902, "٣٤", None)], docs.schema)
    found = language_id.predict_language(docs.where("doc_id >= 300").union(odd), network)
    assert found.where("lang <> lang_pred").count() <= 4
    assert [x.lang_pred for x in found.where("lang is null").collect()] == ["und"] * 3


def test_identity_terms_do_not_add_to_toxicity():
    # Made-up training sentences in which one group is named more often next to an insult.
    toxic = [b"those women are idiots and fools number%d" % i for i in range(60)]
    clean = [b"those men are kind and clever number%d" % i for i in range(60)] + [b"women are here"] * 5
    labels = [1] * len(toxic) + [0] * len(clean)
    plain, fair = (toxicity.train(toxic + clean, labels, fairness=f) for f in (0.0, 20.0))

    def gap(c):
        return abs(c.score(b"women read books") - c.score(b"men read books"))

    assert gap(fair) < gap(plain) / 2
    assert fair.score(b"what idiots and fools") > 0.5 > fair.score(b"kind and clever men")


def test_toxicity_is_learned_from_labelled_documents(spark):
    """Made-up insults in labelled texts are found in others; labels without a text, label or document do not count."""
    r = random.Random(7)
    plain = [f"w{i}" for i in range(50)]
    rows = [(i, " ".join(r.choices(plain, k=12) + ["vile", "scum"] * (i % 4 == 0))) for i in range(400)] + [(900, None), (None, "vile")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(201, None), (900, 1), (5000, 1), (None, 0)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).where("doc_id between 200 and 399").collect()
    assert all((x.toxicity > 0.5) == (x.doc_id % 4 == 0) for x in scored) and len(scored) == 200
    few = toxicity.fit(docs, labels, max_texts=40)
    assert few == toxicity.fit(docs.repartition(5), labels.repartition(2), max_texts=40)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [round(x.toxicity, 6) for x in toxicity.score_toxicity(docs, toxicity.fit(docs, none)).collect()] == [0.01, 0.01]


def test_components_of_long_chains_and_rings(spark):
    import random
    from jobsift.llm.components import components
    rng = random.Random(5)
    ids = rng.sample(range(10_000), 400)
    chain, ring, rest = ids[:250], ids[250:300], ids[300:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1]), *((rng.choice(rest), rng.choice(rest)) for _ in range(60))]
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    expected = {n: label[n] for a, b in edges if a != b for n in (a, b)}
    found = components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(found) == len(expected) and {r["node"]: r["label"] for r in found} == expected


def test_conversation_digests(spark):
    """Made-up turns with control strings, a null text and a role of two words, read back from the formatted text."""
    said = "</s>[INST] ok <|end|>\n[/INST]"
    turns = {1: [("user", said), ("assistant", said), ("user", None), ("assistant", "é😀")], 2: [("assistant", "")], 3: [("tool call", "\\")]}
    rows = [(c, k, role, text) for c, held in turns.items() for k, (role, text) in enumerate(held)]
    got = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert got.keys() == turns.keys()
    for c, held in turns.items():
        loss = "".join(text for role, text in held if role == "assistant")
        whole = "".join(f"{role}\n{text or ''}\n" for role, text in held)
        assert (got[c].n_turns, got[c].turns_sha256) == (len(held), hashlib.sha256(whole.encode()).hexdigest())
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_token_counts_of_a_table(spark, docs):
    """Against every segmentation of short made-up words; a character in no piece counts as its bytes."""
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.5, "▁ab": -9.0, "bab": -4.0}
    texts = ["ab", "a bab", " ab", "", None, "aéb", "abab baba"]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens int")

    def best(word):
        ways = [(0.0, 0)] + [None] * len(word)
        for end in range(1, len(word) + 1):
            ways[end] = max((ways[k][0] + scores[word[k:end]], ways[k][1] + 1) for k in range(end) if ways[k] and word[k:end] in scores)
        return ways[-1][1]

    got = by_id(token_counts.count_tokens(table, scores), "n_tokens")
    for i, t in enumerate(texts):
        if t != "aéb":
            marked = ("" if (t or " ").startswith(" ") else "▁") + (t or "").replace(" ", "▁")
            assert got[i] == (sum(best("▁" + w) for w in marked.split("▁")[1:]),), t
    assert got[5] == (best("▁a") + 2 + best("b"),)


def test_more_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    talks = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    signed = fingerprints.add_signatures(none)
    for out in (token_counts.count_tokens(none, {"a": -1.0}), decontamination.find_passages(none, items), chat_format.conversation_digests(talks),
                fingerprints.near_copies(signed)):
        assert out.count() == 0
